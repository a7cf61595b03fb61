"""Formatting multimodal conversations for training, using only Spark SQL expressions.

A turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a newline. Its content is
its parts concatenated in order: text verbatim, and a placeholder for each image, audio clip or
document. The n-th placeholder of a conversation refers to the n-th entry of its ``attachments``.

Text is escaped to prevent special token injection: a backslash is inserted after any ``<`` followed
by a pipe, a backslash or the end of the part. ``unescape`` is the exact inverse.

A null role, text or list of parts is treated as empty. Turns are ordered by number, nulls last,
then by role and content; duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
form one conversation. Text is never truncated, other columns are dropped, and an empty input gives
an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from sirenlake.functions.evaluation import with_pushdown_barrier

TURN_START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct, setting any unspecified ``PART_FIELDS`` to null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def wrap_text_turns(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in a ``parts`` array with a single text part."""
    parts = array(part("text", text=col("text"))).alias("parts")
    return turns.select("conv_id", "turn", "role", parts)


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into its ``text`` in the output, its ``tokens`` once the model has expanded
    it, and its ``attachment``, if it is one. Override a ``visit_`` method to suit another model.

    Text is estimated from its bytes. An attachment of unknown or senseless size counts as
    ``default_tokens``, and one of an unknown type is kept as a ``file``. A null type means text.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.placeholder("file", part, lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        tokens = ceil(octet_length(text) / self.bytes_per_token)
        return _flat_part_struct(escape(text), tokens, lit(None))

    def visit_image(self, part: Column) -> Column:
        x_patches, y_patches = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder(
            "image", part, when(x_patches > 0, x_patches * y_patches)
        )

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        is_valid = tokens.cast("long").between(1, 2**31)
        tokens = when(is_valid, tokens).otherwise(self.default_tokens).cast("long")
        fields = (
            lit(part_type).alias("type"),
            part["uri"].alias("uri"),
            tokens.alias("tokens"),
        )
        return _flat_part_struct(lit(f"<|{part_type}|>"), tokens, struct(*fields))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Aggregate turns (``conv_id``, ``turn``, ``role``, ``parts``) into one row per conversation.

    Each row has the ``formatted`` text, the ``attachments`` with their type, uri and tokens, the
    ``expanded_tokens`` of all content, and ``loss_spans``: the zero-based ``start`` and ``length``,
    in UTF-8 bytes, of the content of each turn whose role is in ``trained_roles``.

    A row must fit in a task's memory. For unbounded logs, set ``turns_per_segment``: each range of
    that many turn numbers becomes a separate row with a ``segment`` number, and concatenating the
    segments in order gives the same text.
    """
    keys = {"conv_id": col("conv_id")}
    if turns_per_segment:
        keys["segment"] = floor(col("turn") / turns_per_segment)
    flat_parts = transform(coalesce("parts", array()), lambda part: visitor.visit(part))
    rendered = turns.select(
        *[key.alias(name) for name, key in keys.items()],
        "turn",
        "role",
        flat_parts.alias("flat"),
    ).select(
        *keys,
        "turn",
        concat(lit(TURN_START), escape(col("role")), lit(SEPARATOR)).alias("header"),
        concat_ws("", "flat.text").alias("content"),
        col("role").isin(*trained_roles).alias("is_trained"),
        array_compact("flat.attachment").alias("attachments"),
        aggregate("flat.tokens", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "tokens"
        ),
        coalesce("role", lit("")).alias("role"),
    )

    order = asc_nulls_last("turn"), "role", "content", "attachments"
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("content").cast("long")
    end_offset = F.sum(octet_length("header") + length + len(TURN_END)).over(window)
    span = struct(
        (col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    turn_struct = struct(
        "end",
        concat("header", "content", lit(TURN_END)).alias("text"),
        when(col("is_trained"), span).alias("span"),
        "attachments",
    )
    return (
        rendered.withColumn("end", end_offset)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            F.sum("tokens").alias("tokens"),
        )
        .select(
            *keys,
            concat_ws("", "turns.text").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            col("tokens").alias("expanded_tokens"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse ``formatted`` and ``loss_spans`` to add ``turns`` (``role`` and ``text``) and
    ``loss_text`` (the concatenated text of the loss spans). Both are unescaped."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, SEPARATOR, 1)
        text = substring_index(substring_index(turn, SEPARATOR, -1), TURN_END, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return unescape(substring("utf8", start, length).cast("string"))

    raw_turns = array_remove(split("formatted", rf"\Q{TURN_START}\E"), "")
    return (
        conversations.withColumn(
            "utf8", with_pushdown_barrier(col("formatted").cast("binary"))
        )
        .withColumn("turns", transform(raw_turns, parse_turn))
        .withColumn(
            "loss_text", concat_ws("", transform("loss_spans", extract_span_text))
        )
        .drop("utf8")
    )


def _flat_part_struct(text: Column, tokens: Column, attachment: Column) -> Column:
    return struct(
        text.alias("text"), tokens.alias("tokens"), attachment.alias("attachment")
    )
