"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are spans of whole pre-tokens and whose nodes store
character and token totals. Tokens never cross a pre-token boundary, so an edit can only affect the
leaves that it overlaps or is adjacent to.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from ordermill.llm.frames import join_lookup
from ordermill.llm.runtime import apply_text_udf
from ordermill.llm.tokenizer import Encoder, broadcast_encoder

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

# A pre-token never continues from non-whitespace into whitespace, so a leaf can safely end there.
_LEAF_CHARS = 192
_LEAF_PATTERN = re.compile(rf".{{{_LEAF_CHARS}}}.*?\S(?=[ \t\n\r])|.+", re.DOTALL)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class SegmentTree:
    """Sums of (characters, tokens) in heap order: the root is 1, and n has children 2n and 2n+1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width := width // 2:
            children = sums[2 * width : 4 * width]
            sums[width : 2 * width] = children[::2] + children[1::2]
        return cls(sums)

    @classmethod
    def of_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def chars(self) -> int:
        return self.sums.item(1, 0)

    @property
    def tokens(self) -> int:
        return self.sums.item(1, 1)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (node, start, end) of the leaf containing ``position``, clamped to the text."""
        position = max(0, min(position, self.chars - 1))
        node = 1
        start = 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= start + self.sums.item(node, 0):
                start += self.sums.item(node, 0)
                node += 1
        return node, start, start + self.sums.item(node, 0)

    def set_leaves(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Overwrite nodes ``first`` through ``last`` with ``leaves`` and update ancestor sums."""
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = children[::2] + children[1::2]

    def replaced(self, changes: list[tuple[int, int, np.ndarray]]) -> "SegmentTree":
        """Return the tree with leaf ranges replaced, in place if the new leaves fit, else rebuilt."""
        if all(len(leaves) <= last - first + 1 for first, last, leaves in changes):
            for change in changes:
                self.set_leaves(*change)
            return self
        parts, node = [], len(self.sums) // 2
        for first, last, leaves in changes:
            parts += [self.sums[node:first], leaves]
            node = last + 1
        leaves = np.concatenate([*parts, self.sums[node:]])
        return SegmentTree.of_leaves(leaves[leaves[:, 0] > 0])


def _compute_leaf_sizes(text: str, encoder: Encoder) -> np.ndarray:
    sizes = [
        (len(leaf), len(encoder.encode(leaf))) for leaf in _LEAF_PATTERN.findall(text)
    ]
    return np.array(sizes, "<i4").reshape(-1, 2)


def _normalize_edits(edits: Iterable[dict | None], text_length: int) -> Iterator[Edit]:
    """Yield distinct valid edits in order, clamped to the text and trimmed to avoid overlaps."""
    valid_edits = {
        Edit(
            edit["start"],
            max(edit["start"], edit["end"] or 0),
            edit["replacement"] or "",
        )
        for edit in edits
        if edit and edit["start"] is not None
    }
    cursor = 0
    for edit in sorted(valid_edits):
        start = min(max(edit.start, cursor), text_length)
        cursor = min(max(edit.end, start), text_length)
        yield Edit(start, cursor, edit.replacement)


def _apply_edits_to_span(text: str, start: int, end: int, edits: list[Edit]) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. All edits must lie within the span."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _recount_edited_leaves(
    text: str, tree: SegmentTree, edits: list[Edit], encoder: Encoder
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (first node, last node, new leaves) for each range of leaves affected by the edits.

    Each range includes the character on either side of its edits. The two characters at each range
    boundary are therefore unchanged, so it remains a pre-token boundary.
    """
    edit_groups: list[list[Edit]] = []
    group_end = -1
    for edit in edits:
        if max(0, edit.start - 1) >= group_end:
            edit_groups.append([])
        edit_groups[-1].append(edit)
        group_end = max(1, tree.locate(edit.end)[2])
    for group in edit_groups:
        first, start, _ = tree.locate(group[0].start - 1)
        last, _, end = tree.locate(group[-1].end)
        yield first, last, _compute_leaf_sizes(
            _apply_edits_to_span(text, start, end, group), encoder
        )


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens`` for the full ``text``, and ``token_tree`` for incremental updates.

    Null or empty text has zero tokens. Rows are processed independently, without a shuffle.
    """
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer)

    def build_token_tree(text: bytes) -> tuple[int, bytes]:
        tree = SegmentTree.of_leaves(
            _compute_leaf_sizes(text.decode(errors="replace"), encoder_bc.value)
        )
        return tree.tokens, tree.sums.tobytes()

    result = apply_text_udf(
        build_token_tree, "n_tokens long, token_tree binary", "text"
    )
    return docs.withColumns({name: result[name] for name in ("n_tokens", "token_tree")})


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add or replace ``edits`` from rows of ``doc_id``, ``start``, ``end`` and ``replacement``.

    Edits with a null or unmatched id are ignored. Documents that share an id all get its edits.
    """
    edit = struct("start", "end", "replacement")
    edits_by_doc = (
        edits.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(collect_set(edit).alias("edits"))
    )
    return join_lookup(docs, {"doc_id": col("doc_id")}, edits_by_doc)


def apply_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to ``text``, ``token_tree`` and ``n_tokens``, then drop ``edits``.

    ``docs`` must come from :func:`count_tokens` or an earlier call, using the same tokenizer.
    ``reencoded_chars`` reports how much text was re-encoded; ``n_tokens`` covers the full text.

    An edit replaces the code points in [``start``, ``end``) with ``replacement``, using zero-based
    offsets into the original text. A null ``replacement`` deletes and a null ``end`` inserts. Edits
    are applied in sorted order, clamped to the text and trimmed where they overlap earlier edits.
    Duplicate edits are applied once, and edits with a null start are ignored. Null text is returned
    as empty. The tree is rebuilt if it is missing or does not match the text length.
    """
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer)

    def edit_row(
        text_bytes: bytes, tree_bytes: bytes | None, raw_edits: list | None
    ) -> tuple[str, bytes, int, int]:
        text = text_bytes.decode(errors="replace")
        encoder = encoder_bc.value
        reencoded_chars = 0
        if not tree_bytes or (tree := SegmentTree.of_bytes(tree_bytes)).chars != len(
            text
        ):
            tree = SegmentTree.of_leaves(_compute_leaf_sizes(text, encoder))
            reencoded_chars = len(text)
        edits = list(_normalize_edits(raw_edits or [], len(text)))
        changes = list(_recount_edited_leaves(text, tree, edits, encoder))
        reencoded_chars += sum(int(leaves[:, 0].sum()) for _, _, leaves in changes)
        tree = tree.replaced(changes)
        return (
            _apply_edits_to_span(text, 0, len(text), edits),
            tree.sums.tobytes(),
            tree.tokens,
            reencoded_chars,
        )

    schema = "text string, token_tree binary, n_tokens long, reencoded_chars long"
    result = apply_text_udf(
        edit_row, schema, "text", col("token_tree"), col("edits").cast(EDITS_TYPE)
    )
    output_cols = ("text", "token_tree", "n_tokens", "reencoded_chars")
    return docs.withColumns({name: result[name] for name in output_cols}).drop("edits")
