"""Formatting conversations as training text with a loss mask, with built-in functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    decode,
    lit,
    replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from listpanel.llm.columns import (
    BYTES_PER_CODE_POINT,
    bind_once,
    encode_utf32,
    prefix_sums,
)
from listpanel.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These three and the ``reserved`` strings of other templates are control strings. Inside a role
    or text, the opening bracket of a control string and every ``&`` are written as a character
    reference like ``&#60;``, so no text can forge a turn and every text can be read back.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self._escaped[1:]:
            if not re.fullmatch(r"[<\[][^<>\[\]&]+[>\]]", control):
                raise ValueError(
                    f"{control!r} must be one pair of brackets around plain text"
                )
        if len({self.turn_start, self.text_start, self.turn_end}) < 3:
            raise ValueError("the three marks of a turn must differ")

    @property
    def _escaped(self) -> tuple[str, ...]:
        return ("&", self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        for plain in self._escaped:
            text = replace(text, lit(plain), lit(_escape_first_char(plain)))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        for plain in reversed(self._escaped):
            text = replace(text, lit(_escape_first_char(plain)), lit(plain))
        return text

    def render(self, turns: Column) -> Column:
        """The ``formatted`` text of an array of turns, and the ``loss_spans`` in it."""

        def piece(turn: Column) -> Column:
            role = self.escape(turn["role"])
            return struct(
                concat(lit(self.turn_start), role, lit(self.text_start)).alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("is_trained"),
            )

        def written(piece: Column) -> Column:
            return concat(piece["head"], piece["body"], lit(self.turn_end))

        def loss_span(piece: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.turn_end)
            span = struct(
                (end - F.length(piece["body"])).alias("start"), end.alias("end")
            )
            return when(piece["is_trained"], span)

        def assemble(pieces: Column) -> Column:
            ends = prefix_sums(
                transform(pieces, lambda piece: F.length(written(piece)))
            )
            return struct(
                array_join(transform(pieces, written), "").alias("formatted"),
                array_compact(zip_with(pieces, ends, loss_span)).alias("loss_spans"),
            )

        return bind_once(transform(turns, piece), assemble)

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as they were before :meth:`render`."""

        def turn(written: Column) -> Column:
            role = substring_index(written, self.text_start, 1)
            rest = substring_index(written, self.text_start, -1)
            text = substring_index(rest, self.turn_end, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pieces = split(formatted, rf"\Q{self.turn_start}\E")
        return transform(F.filter(pieces, lambda _, n: n > 0), turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""

        def text_at(points: Column, span: Column) -> Column:
            # Decoding drops a leading byte-order mark, so start one character early.
            first = span["start"] - 1
            length = span["end"] - span["start"] + 1
            wider = substring(
                points, first * BYTES_PER_CODE_POINT + 1, length * BYTES_PER_CODE_POINT
            )
            return self.unescape(substr(decode(wider, "UTF-32"), lit(2)))

        return bind_once(
            encode_utf32(formatted),
            lambda points: transform(loss_spans, lambda span: text_at(points, span)),
        )


def _escape_first_char(plain: str) -> str:
    return f"&#{ord(plain[0])};{plain[1:]}"


def format_chats(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the best ``branches`` paths of each reply tree, each as one conversation.

    Returns ``conv_id``, ``branch``, ``score``, the ``formatted`` text, and ``loss_spans``: the
    ``start`` and exclusive ``end``, in code points, of each text of a trained role. An empty text
    keeps its turn and its span. :func:`~listpanel.llm.reply_trees.best_branches` describes the
    messages and what becomes of nulls, repeats and ties. No text is shortened. Other columns are
    ignored, and an empty table gives an empty one.
    """
    paths = select_best_branches(messages, branches)
    rendered = paths.withColumn("rendered", template.render(col("turns")))
    return rendered.select("conv_id", "branch", "score", "rendered.*")
