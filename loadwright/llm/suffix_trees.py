"""Repeated word passages, found in prefix-partitioned suffix trees.

Suffixes (one for each word of a repeated region) are split into groups by a prefix whose
length follows its frequency: eight words, or the whole window for very common prefixes.
Each group fits in memory and gets its own subtree. The subtree is grown from the root,
eight words an edge; a node with one leaf holds no repeat and isn't grown further. What
stands under an internal node ``window`` words deep is a repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from loadwright.llm import arrays as A
from loadwright.llm.repeats import Contexts, Search, by_fingerprint, repeats_removed, units_of

EDGE = 8


def deep_nodes(words: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes (indexes into ``at``) below internal nodes of the given depth, and their nodes."""
    alive, node = np.arange(len(at)), group
    edges = A.gram_codes(words, EDGE)
    for d in [*range(0, depth - EDGE, EDGE), depth - EDGE]:
        node = A.ranks(edges[at[alive] + d], node)
        inner = np.bincount(node)[node] > 1
        alive, node = alive[inner], node[inner]
        if not len(alive):
            break
    return alive, node


def word_search(window: int) -> Search:
    def find(c: Contexts) -> np.ndarray:
        u = units_of(c.data, c.offsets, words=True)
        at = A.ranges(u.texts[:-1], c.windows)
        context = np.repeat(np.arange(len(c.docs)), c.windows)
        leaves, node = deep_nodes(u.codes, at, c.grams[context].astype(np.int64), window)
        doc = c.docs[context[leaves]]
        later = leaves[doc > A.group_min(A.ranks(node), doc)]
        masks = np.zeros(len(c.docs), np.uint64)
        np.bitwise_or.at(masks, context[later], np.uint64(1) << (at[later] - u.texts[context[later]]).astype(np.uint64))
        return masks

    return Search(words=True, k=EDGE, window=window, route=by_fingerprint, find=find)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, carry: Sequence[str] = (), spaced: bool = True) -> DataFrame:
    """Remove every word covered by ``window`` words that also start in an earlier document.

    Words are separated by ASCII whitespace and compared unchanged. See
    ``repeats.repeats_removed`` for the columns and for nulls, ties and repeated ids. The
    window has 9 to 71 words.
    """
    if not EDGE < window < EDGE + 64:
        raise ValueError("window must have 9 to 71 words")
    return repeats_removed(docs, id_col, text_col, word_search(window), carry, spaced)
