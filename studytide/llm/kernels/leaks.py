"""Detect benchmark leakage by searching one shard of the test item index with document passages and verifying hits."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studytide.llm.kernels.arrays import (
    Words,
    build_byte_mask,
    sizes_to_offsets,
    ragged_indices,
    run_starts,
    split_words,
)
from studytide.llm.kernels.wand import BlockMaxIndex

ASCII_SEPARATORS = build_byte_mask(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Parameters and thresholds for detecting a leaked test item in a document.

    Each item is indexed as entries of up to ``entry_terms`` terms. Passages are twice that length with
    50% overlap, so a copied entry is always fully contained in some passage. A passage retrieves an
    entry if its BM25 score is at least ``min_score`` times the entry's score against itself.

    The overlap of a question or answer is the fraction of its terms covered by n-grams of length
    ``gram_terms`` that also occur in the document; one shorter than that must match in full. An item
    has leaked if its question and, when present, its answer both have an overlap of at least ``min_overlap``.
    """

    entry_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.35
    gram_terms: int = 5
    min_overlap: float = 0.5


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, with one token per character for Chinese and Japanese."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_SEPARATORS, " ")
    return split_words(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 "), ASCII_SEPARATORS
    )


def term_lists(texts: pa.Array) -> pa.ListArray:
    terms = tokenize_texts(texts)
    return pa.ListArray.from_arrays(
        terms.first.astype(np.int32), terms.values.cast(pa.string())
    )


class LeakFinder:
    """Finds leaked test items using their ``postings`` and their tokenized ``question`` and ``answer``."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self.item_ids = items["item_id"].to_pylist()
        self.rules = rules
        postings = items["postings"].combine_chunks()
        parts, terms, impacts = map(
            postings.flatten().field, ("part", "term", "impact")
        )
        terms = terms.cast(pa.large_binary()).dictionary_encode()
        impacts = impacts.to_numpy()
        item_part_keys = (
            pc.list_parent_indices(postings).to_numpy() << 32 | parts.to_numpy()
        )
        entry_keys, entries = np.unique(item_part_keys, return_inverse=True)
        # Entries with few terms have the highest impacts, so they get the lowest ids.
        entry_order = np.argsort(-np.bincount(entries, impacts**2))
        self.item_of_entry = (entry_keys[entry_order] >> 32).tolist()
        self.vocabulary = terms.dictionary
        self.index = BlockMaxIndex(
            terms.indices.to_numpy(), np.argsort(entry_order)[entries], impacts
        )
        term_columns = (items[name].combine_chunks() for name in ("question", "answer"))
        self.parts = [
            (self._codes(column.values), column.offsets.to_numpy())
            for column in term_columns
        ]

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked items found in each text."""
        words = tokenize_texts(texts)
        stride = self.rules.entry_terms
        term_ids = self._codes(words.values)
        n_passages = np.maximum(-(-np.diff(words.first) // stride) - 1, 1)
        text_indices, passage_numbers = (
            column.tolist() for column in ragged_indices(n_passages)
        )

        candidates = defaultdict(list)
        for passage, entry, score in self.index.search(
            *self._queries(term_ids, words, n_passages), self.rules.min_score
        ):
            candidates[text_indices[passage], self.item_of_entry[entry]].append(
                (score, passage_numbers[passage])
            )

        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item), hits in candidates.items():
            text_terms = term_ids[words.first[text_idx] : words.first[text_idx + 1]]
            contexts = [
                text_terms[max(n - 1, 0) * stride : (n + 3) * stride].tolist()
                for n in {n for _, n in hits}
            ]
            overlaps = [
                self._overlap(
                    terms[offsets[item] : offsets[item + 1]].tolist(), contexts
                )
                for terms, offsets in self.parts
            ]
            if all(
                overlap is None or overlap >= self.rules.min_overlap
                for overlap in overlaps
            ):
                leaks[text_idx].append((self.item_ids[item], max(hits)[0], *overlaps))
        return pa.array(leaks, pa.list_(LEAK_TYPE))

    def _codes(self, terms: pa.Array) -> np.ndarray:
        """Map each term to its vocabulary id, or -1 if it is out of vocabulary."""
        return pc.fill_null(
            pc.index_in(terms.cast(pa.large_binary()), self.vocabulary), -1
        ).to_numpy()

    def _queries(
        self, term_ids: np.ndarray, words: Words, n_passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, term id) pairs for in-vocabulary terms."""
        positions = np.flatnonzero(term_ids >= 0)
        rows = np.repeat(
            np.arange(len(n_passages)), np.diff(np.searchsorted(positions, words.first))
        )
        stride_idx = (positions - words.first[rows]) // self.rules.entry_terms
        offsets = sizes_to_offsets(n_passages)[rows]
        passages = [
            offsets + np.maximum(stride_idx - 1, 0),
            offsets + np.minimum(stride_idx, n_passages[rows] - 1),
        ]
        pairs = np.sort(
            np.concatenate(
                [passage << 32 | term_ids[positions] for passage in passages]
            ),
            kind="stable",
        )
        pairs = pairs[run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _overlap(
        self, terms: Sequence[int], passages: Sequence[Sequence[int]]
    ) -> float | None:
        if not terms:
            return None
        size = min(self.rules.gram_terms, len(terms))
        passage_ngrams = {
            ngram for passage in passages for ngram in _ngrams(passage, size)
        }
        starts = [
            start
            for start, ngram in enumerate(_ngrams(terms, size))
            if ngram in passage_ngrams
        ]
        return len(
            {start + offset for start in starts for offset in range(size)}
        ) / len(terms)


def _ngrams(terms: Sequence[int], size: int) -> zip:
    return zip(*(terms[offset:] for offset in range(size)), strict=False)
