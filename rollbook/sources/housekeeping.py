"""Store maintenance: compaction and detection of unreferenced folders."""

from rollbook.sources import revisions
from rollbook.sources.files import SharedPath
from rollbook.sources.store import Store

# Folders that hold a store's commit log and streaming checkpoints.
_METADATA_FOLDERS = ("_versions", "_streams")


def compact(store: Store, table_name: str, max_folders: int = 1) -> int:
    """Compact small folders in partitions that exceed ``max_folders`` and return the number merged.

    A folder larger than all smaller ones combined is skipped, so each row is rewritten only a
    logarithmic number of times regardless of how often compaction runs. The caller must commit.
    """
    small_folders = []
    for paths in store.folders(table_name).values():
        if len(paths) > max_folders:
            by_size = sorted(
                (SharedPath(store.spark, path).size(), path) for path in paths
            )
            while by_size and 2 * by_size[-1][0] > sum(size for size, _ in by_size):
                by_size.pop()
            small_folders += [path for _, path in by_size]
    if small_folders:
        store.unlist(table_name, small_folders)
        df = store.read_folders(table_name, small_folders)
        key = store.key(table_name)
        store.append(table_name, revisions.latest(df, key) if key else df)
    return len(small_folders)


def find_unreferenced_folders(store: Store, *tables: str) -> list[str]:
    """Return superseded and uncommitted folders for the given tables (all tables by default).

    The library never deletes them, because it cannot know whether a reader of an older version, an
    active writer or another store that references them still needs them.
    """
    referenced = {path for name in store for path in store.paths(name)}
    unreferenced = []
    for data_root in (
        store.root / name
        for name in store.root.names()
        if name not in _METADATA_FOLDERS
    ):
        for entry in data_root.names():
            if not tables or entry.partition(".")[0] in tables:
                folder = data_root / entry
                partitions = [
                    folder / name for name in folder.names() if "=" in name
                ] or [folder]
                unreferenced += [
                    path for path in map(str, partitions) if path not in referenced
                ]
    return unreferenced
