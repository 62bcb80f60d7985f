"""Password column encryption and key rotation.

Passwords are encrypted in the task that reads them and compared by keyed fingerprints, so no
plaintext password is written to a table, a scratch folder or a shuffle file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.crypto import Cipher
from rollbook.operators import union_all
from rollbook.operators.conform import add_derived_columns
from rollbook.schema import PASSWORD_BYTES, PERSON_TABLES, STORED_SPECS, id_column
from rollbook.session import run_per_table
from rollbook.sources.housekeeping import find_unreferenced_folders
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
)

# Insecure dummy keys, accepted only for dry runs that write to scratch space.
DEMO_KEY = b"not-a-real-key-1"
ALTERNATE_DEMO_KEY = b"not-a-real-key-2"


def get_cipher(
    spark: SparkSession, key: bytes | None, output_dir: Folder | None
) -> Cipher:
    """Return the job's cipher. An explicit key is required if the output is persisted."""
    if key is None and output_dir is not None:
        raise ValueError("A job that stores passwords in an output folder needs a key")
    return Cipher(spark, DEMO_KEY if key is None else key)


def encrypt_columns(
    df: DataFrame, column_mapping: Mapping[str, str], cipher: Cipher
) -> DataFrame:
    """Encrypt each plaintext column and rename it according to ``column_mapping``."""
    encrypted_df = df.withColumns(
        {column: cipher.encrypt(column) for column in column_mapping}
    )
    return encrypted_df.withColumnsRenamed(dict(column_mapping))


def flag_decryption_matches(
    stored_df: DataFrame,
    raw_df: DataFrame,
    person_table: str,
    cipher: Cipher,
    flag_col: str,
) -> DataFrame:
    """Flag whether each stored password decrypts to the extract's value; null if none is stored."""
    join_key = id_column(person_table)
    expected_df = raw_df.select(
        join_key, cipher.fingerprint("password_text").alias("_expected")
    ).distinct()
    is_match = cipher.fingerprint(cipher.decrypt("password")).eqNullSafe(
        F.col("_expected")
    )
    flag = F.when(F.isnotnull("password"), is_match)
    return (
        stored_df.join(expected_df, join_key)
        .withColumn(flag_col, flag)
        .drop("_expected")
    )


def select_person_columns(df: DataFrame, person_table: str, *columns: str) -> DataFrame:
    """Select ``person_type``, ``person_id`` and ``columns`` as a common person schema."""
    return df.selectExpr(
        f"'{person_table}' AS person_type", f"{person_table}_id AS person_id", *columns
    )


def store_encrypted(
    store: Store, person_table: str, raw_df: DataFrame, cipher: Cipher
) -> None:
    """Encrypt an extract's passwords and overwrite its table, without validating or committing."""
    encrypted_df = encrypt_columns(raw_df, {"password_text": "password"}, cipher)
    deduplicated_df = encrypted_df.dropDuplicates([id_column(person_table)])
    store.replace(
        person_table, add_derived_columns(deduplicated_df, STORED_SPECS[person_table])
    )


def encrypt_passwords(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
    wrong_key: bytes = ALTERNATE_DEMO_KEY,
) -> DataFrame:
    """Store all people with encrypted passwords, and check that only ``key`` decrypts them."""
    tables = open_tables(spark, source)
    store = open_output_store(spark, output_dir)
    cipher = get_cipher(spark, key, output_dir)
    wrong_cipher = Cipher(spark, wrong_key)
    with store.transaction():
        run_per_table(
            spark,
            PERSON_TABLES,
            lambda name: store_encrypted(store, name, tables[name], cipher),
        )

    def verify_table(person_table: str) -> DataFrame:
        checked_df = flag_decryption_matches(
            store[person_table],
            tables[person_table],
            person_table,
            cipher,
            "round_trip_ok",
        )
        return select_person_columns(
            checked_df.withColumn("wrong_key_ok", wrong_cipher.opens("password")),
            person_table,
            "password",
            "length(password) AS cipher_bytes",
            f"length(password) <= {PASSWORD_BYTES} AS fits_column",
            "round_trip_ok",
            "wrong_key_ok",
        )

    return union_all(map(verify_table, PERSON_TABLES))


def rotate_key(store: Store, old_key: bytes, new_key: bytes) -> DataFrame:
    """Re-encrypt all stored passwords with a new key, commit, and return each person's status.

    A value's authentication tag identifies its key, so an interrupted rotation can be resumed by
    rerunning it. ``status`` is ROTATED, ALREADY_NEW, NO_PASSWORD, or UNREADABLE for a value that
    neither key decrypts, which is left unchanged. Replaced folders are never deleted, so use
    ``find_decryptable_folders`` to list those that must be removed to retire the old key.
    """
    if old_key == new_key:
        raise ValueError("The new key must differ from the old one")
    old_cipher = Cipher(store.spark, old_key)
    new_cipher = Cipher(store.spark, new_key)

    def reencrypt_table(person_table: str) -> DataFrame:
        status = (
            F.when(F.isnull("password"), "NO_PASSWORD")
            .when(F.isnotnull("_plain"), "ROTATED")
            .when(new_cipher.opens("password"), "ALREADY_NEW")
            .otherwise("UNREADABLE")
        )
        rotated_df = (
            store[person_table]
            .withColumn("_plain", old_cipher.decrypt("password"))
            .withColumn("status", status)
            .withColumn(
                "password", F.coalesce(new_cipher.encrypt("_plain"), "password")
            )
        )
        store.replace(person_table, rotated_df.drop("_plain"))
        status_df = select_person_columns(
            store[person_table], person_table, "status", "password"
        )
        store.hide_column(person_table, "status")
        return status_df

    with store.transaction():
        status_by_table = run_per_table(store.spark, PERSON_TABLES, reencrypt_table)
    return union_all(status_by_table.values())


def find_decryptable_folders(store: Store, key: bytes) -> list[str]:
    """List unreferenced person table folders that still contain a password ``key`` can decrypt."""
    is_decryptable = Cipher(store.spark, key).opens("password")
    folders = find_unreferenced_folders(store, *PERSON_TABLES)

    def has_decryptable_password(folder: str) -> bool:
        return (
            not store.spark.read.schema("password binary")
            .parquet(folder)
            .where(is_decryptable)
            .isEmpty()
        )

    return [
        folder
        for folder, found in run_per_table(
            store.spark, folders, has_decryptable_password
        ).items()
        if found
    ]


def verify_rotation(
    rotation_df: DataFrame, raw_tables: Tables, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Flag whether the new key recovers each password and whether the old key still decrypts it."""
    old_cipher = Cipher(rotation_df.sparkSession, old_key)
    new_cipher = Cipher(rotation_df.sparkSession, new_key)

    def verify_table(person_table: str) -> DataFrame:
        person_df = rotation_df.where(F.col("person_type") == person_table)
        person_df = person_df.withColumnRenamed("person_id", id_column(person_table))
        checked_df = flag_decryption_matches(
            person_df, raw_tables[person_table], person_table, new_cipher, "new_key_ok"
        )
        return select_person_columns(
            checked_df, person_table, "status", "password", "new_key_ok"
        )

    return union_all(map(verify_table, PERSON_TABLES)).withColumn(
        "old_key_ok", old_cipher.opens("password")
    )
