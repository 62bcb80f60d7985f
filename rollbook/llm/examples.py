"""A bounded sample of labelled texts for training a classifier with cross-validation."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import mix64, chunk_by_size, window_hashes
from rollbook.llm.convnet import ConvNet, ConvNetConfig, train
from rollbook.llm.texts import blocks, hash_terms

# Two texts are near-duplicates if this fraction of their MinHashes over five-word shingles match.
_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.8
_PERMUTATIONS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)

_WORDS_PER_CHUNK = 1 << 17
_MAX_CONCURRENT_FITS = 2


class TrainingExamples:
    """Word hashes and labels from a table with ``text`` and ``label`` columns.

    All texts are used for training, but the sample weights in each near-duplicate cluster sum to 1.
    Otherwise every rare word in a heavily duplicated toxic text would look toxic. Each cluster is
    also assigned to a single fold.
    """

    def __init__(self, sample: pa.Table) -> None:
        self.texts: list[np.ndarray] = []
        for block in blocks(sample.to_batches()):
            word_hashes, offsets = hash_terms(block["text"])
            self.texts += [word_hashes[start:end] for start, end in pairwise(offsets)]
        self.labels = np.array(sample["label"].to_pylist(), np.int64)
        self.families = _cluster_near_duplicates(self.texts)
        self.worth = 1 / np.bincount(self.families)[self.families]

    def cross_fit(
        self, config: ConvNetConfig, num_folds: int
    ) -> tuple[ConvNet, np.ndarray]:
        """Return a model trained on all texts and the out-of-fold score of each text."""
        scores = np.zeros(len(self.texts))

        def score_fold(fold: int) -> None:
            is_held_out = self.families % num_folds == fold
            model = self._fit(~is_held_out, config)
            held_out = np.flatnonzero(is_held_out)
            sizes = np.array([len(self.texts[i]) for i in held_out], np.int64)
            for chunk in chunk_by_size(sizes, _WORDS_PER_CHUNK):
                word_hashes = np.concatenate([self.texts[i] for i in held_out[chunk]])
                scores[held_out[chunk]] = model.scores(
                    word_hashes, np.cumsum([0, *sizes[chunk]])
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            full_model_future = pool.submit(
                self._fit, np.ones(len(self.texts), np.bool_), config
            )
            list(pool.map(score_fold, range(num_folds)))
        return full_model_future.result(), scores

    def _fit(self, train_mask: np.ndarray, config: ConvNetConfig) -> ConvNet:
        texts = [self.texts[i] for i in np.flatnonzero(train_mask)]
        return train(texts, self.labels[train_mask], config, self.worth[train_mask])


def _cluster_near_duplicates(texts: list[np.ndarray]) -> np.ndarray:
    """Return cluster ids. A text joins the first similar cluster that shares its first MinHash."""
    representatives = np.zeros((len(texts), len(_PERMUTATIONS)), np.uint64)
    cluster_ids = []
    by_first_hash = defaultdict(list)
    num_clusters = 0
    for word_hashes in texts:
        shingles = window_hashes(word_hashes, min(len(word_hashes), _SHINGLE_WORDS))
        signature = (_PERMUTATIONS[:, None] * shingles).min(axis=1, initial=2**64 - 1)
        bucket = by_first_hash[signature[0]]
        matches = np.flatnonzero(
            (representatives[bucket] == signature).mean(axis=1) >= _MIN_SIMILARITY
        )
        cluster_ids.append(bucket[matches[0]] if len(matches) else num_clusters)
        if not len(matches):
            representatives[num_clusters] = signature
            bucket.append(num_clusters)
            num_clusters += 1
    return np.array(cluster_ids, np.int64)
