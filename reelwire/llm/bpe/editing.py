"""Incremental tokenization that keeps token ids exact when texts are appended to or edited.

An editable document has a ``prefix_table`` holding the last token of every byte prefix of each
piece, and each piece's starting byte offset. An edit re-tokenizes only the surrounding pieces.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelwire.llm.bpe.splitting import iter_pieces
from reelwire.llm.bpe.tokenizer import Tokenizer, common_prefix_length
from reelwire.llm.common.batches import sanitize_text
from reelwire.llm.common.frames import temp_column_name
from reelwire.operators.frames import with_column_no_inline

# Maximum number of characters the split pattern may read past a match. Lookbehind is unsupported.
LOOKAHEAD = 3

_INT_LIST_TYPE = pa.list_(pa.int32())
_PREFIX_TABLE_TYPE = pa.struct(
    {"last_tokens": _INT_LIST_TYPE, "piece_starts": _INT_LIST_TYPE}
)
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "prefix_table": _PREFIX_TABLE_TYPE,
        "token_ids": _INT_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class EditableText:
    text: str
    last_tokens: list[int]
    piece_starts: list[int]

    def replaced(
        self, tokenizer: Tokenizer, start: int, end: int, replacement: str
    ) -> "EditableText":
        """Return a copy with the code points in ``[start, end)`` replaced by ``replacement``."""
        head, tail = self.text[:start], self.text[end:]
        text = head + replacement + tail
        head_bytes = head.encode()
        tail_start = len(head_bytes) + len(replacement.encode())
        shift = tail_start + len(tail.encode()) - len(self.last_tokens)

        n_reused = max(
            0, bisect_right(self.piece_starts, len(head[:-LOOKAHEAD].encode())) - 1
        )
        offset = self.piece_starts[n_reused] if n_reused else 0
        last_tokens = self.last_tokens[:offset]
        piece_starts = self.piece_starts[:n_reused]
        old_bytes = self.text.encode()
        old_ends = [*self.piece_starts[1:], len(self.last_tokens)]
        pieces = iter_pieces(tokenizer.pattern, text, len(head_bytes[:offset].decode()))
        for piece in map(str.encode, pieces):
            offset, piece_table = len(last_tokens), []
            old_offset = offset - shift if offset >= tail_start else offset
            old_index = bisect_left(self.piece_starts, old_offset)
            if self.piece_starts[old_index : old_index + 1] == [old_offset]:
                if offset >= tail_start:
                    # Piece boundaries have realigned with the old split, so reuse the remainder.
                    last_tokens += self.last_tokens[old_offset:]
                    piece_starts += [
                        start + shift for start in self.piece_starts[old_index:]
                    ]
                    break
                prefix_length = common_prefix_length(
                    old_bytes[offset : old_ends[old_index]], piece
                )
                piece_table = self.last_tokens[offset : offset + prefix_length]
            tokenizer.vocabulary.extend(piece_table, piece)
            last_tokens += piece_table
            piece_starts.append(offset)
        return EditableText(text, last_tokens, piece_starts)


def _apply_edit(docs: DataFrame, tokenizer: Tokenizer, *edit_cols: Column) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_batch(rows: pa.Array) -> pa.Array:
        results = [pa.array([], _EDIT_RESULT_TYPE)]
        for row in rows:
            text, table, start, end, replacement = row.as_py().values()
            if table is None:
                original = EditableText("", [], []).replaced(tokenizer, 0, 0, text)
            else:
                original = EditableText(text, **table)
            start = len(text) if start is None else max(0, start)
            text, *table = vars(
                original.replaced(tokenizer, start, max(start, end or 0), replacement)
            ).values()
            ids = tokenizer.vocabulary.encoding(table[0])
            results.append(pa.array([(text, tuple(table), ids)], _EDIT_RESULT_TYPE))
        return pa.concat_arrays(results)

    input_cols = [sanitize_text("text"), F.col("prefix_table"), *edit_cols]
    input_struct = F.struct(
        *[column.alias(str(i)) for i, column in enumerate(input_cols)]
    )
    temp_col = temp_column_name()
    docs = with_column_no_inline(docs, temp_col, edit_batch(input_struct))
    output_cols = {
        field.name: docs[temp_col][field.name] for field in _EDIT_RESULT_TYPE
    }
    return docs.withColumns(output_cols).drop(temp_col)


def replace_text(
    docs: DataFrame,
    tokenizer: Tokenizer,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the code points in ``[start, end)`` of each editable document with ``replacement``.

    The resulting ``text``, ``prefix_table`` and ``token_ids`` match ``make_editable`` on the new
    text. Offsets are clamped to the text. A null ``start`` means the end of the text, a null
    ``end`` deletes nothing, and a null ``replacement`` inserts nothing.
    """
    return _apply_edit(
        docs,
        tokenizer,
        start.cast("long"),
        end.cast("long"),
        sanitize_text(replacement),
    )


def append_text(docs: DataFrame, tokenizer: Tokenizer, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each editable document."""
    return replace_text(docs, tokenizer, F.lit(None), F.lit(None), suffix)


def make_editable(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``prefix_table`` and ``token_ids``; a null ``text`` becomes empty."""
    reset_docs = docs.withColumn(
        "prefix_table", F.lit(None).cast(from_arrow_type(_PREFIX_TABLE_TYPE))
    )
    return append_text(reset_docs, tokenizer, F.lit(""))
