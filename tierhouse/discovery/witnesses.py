"""Prune candidate keys and functional dependencies within a task by finding row pairs that violate them."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refuted_candidates(
    holds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``number`` of each candidate key on which two distinct rows in the same batch match.

    ``holds[number, column]`` is a mask of each candidate's columns, smallest candidates first. One row pair
    refutes every subset of the columns it matches on, so few candidates need to be checked directly.
    """
    is_candidate = np.ones(len(holds), bool)
    for batch in batches:
        codes, is_duplicate = _factorize_batch(batch)
        is_pending = is_candidate.copy()
        while is_pending.any():
            column_mask = holds[is_pending.argmax()]
            dup_codes = codes[:, is_duplicate[column_mask].all(axis=0)]
            order = np.lexsort(dup_codes[column_mask])
            violations = np.flatnonzero(
                ~np.diff(dup_codes[column_mask][:, order]).any(axis=0)
            )
            if len(violations):
                diff_mask = (
                    dup_codes[:, order[violations[0]]]
                    != dup_codes[:, order[violations[0] + 1]]
                )
                is_candidate &= holds[:, diff_mask].any(axis=1)
                is_pending &= is_candidate
            else:
                is_pending &= ~holds[:, column_mask].all(axis=1)
    yield pa.record_batch([np.flatnonzero(~is_candidate)], ["number"])


def refuted_dependencies(
    holds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(number, dependent)`` where two rows in a batch match on the determinant but not on the dependent.

    ``holds`` is a mask of each determinant's columns, as in ``refuted_candidates``. Once a dependency
    holds within a batch, supersets of its determinant are skipped for that dependent.
    """
    is_candidate = ~holds
    for batch in batches:
        codes, is_duplicate = _factorize_batch(batch)
        is_pending = is_candidate.copy()
        while is_pending.any():
            column_mask = holds[is_pending.any(axis=1).argmax()]
            dup_codes = codes[:, is_duplicate[column_mask].all(axis=0)]
            diffs = np.diff(dup_codes[:, np.lexsort(dup_codes[column_mask])]) != 0
            diffs = diffs[:, ~diffs[column_mask].any(axis=0)]
            is_violated = diffs.any(axis=1)
            for pair_index in {
                column_diffs.argmax() for column_diffs in diffs[is_violated]
            }:
                diff_mask = diffs[:, pair_index]
                is_candidate[np.ix_(~holds[:, diff_mask].any(axis=1), diff_mask)] = (
                    False
                )
            is_pending[np.ix_(holds[:, column_mask].all(axis=1), ~is_violated)] = False
            is_pending &= is_candidate
    yield pa.record_batch(
        list(np.nonzero(~is_candidate & ~holds)), ["number", "dependent"]
    )


def _factorize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes and a duplicate-value mask, both indexed by column and distinct row."""
    codes = np.stack(
        [
            pc.dictionary_encode(column, "encode").indices.to_numpy()
            for column in batch.columns
        ]
    )
    codes = codes[:, _distinct_rows(codes)]
    return codes, np.stack([np.bincount(column)[column] > 1 for column in codes])


def _distinct_rows(codes: np.ndarray) -> np.ndarray:
    order = np.lexsort(codes)
    return order[np.diff(codes[:, order], prepend=-1).any(axis=0)]
