"""Formatting conversations whose turns are lists of typed content parts.

A turn is rendered as ``<turn ROLE>``, a newline, its parts, then ``</turn>`` and a newline. A
visitor converts each part into a piece of the output. Text is written inline, while an image, audio
clip or document becomes a numbered placeholder such as ``<image 1>``, with its URI and expanded
token count stored alongside the text. ``&``, ``<`` and ``>`` in roles and text are escaped as
entities, so content is never mistaken for a marker and can always be restored.

Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    format_string,
    greatest,
    isnull,
    lit,
    lower,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from furrow.functions.numbers import finite_or_null
from furrow.llm.columns import let, running_totals, array_sum, sanitize_text
from furrow.llm.paging import split_into_pages
from furrow.operators.ordering import add_running_total

# Content part schema. The type is text, image, audio or document; inapplicable fields are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
SEGMENT_TURNS = 128

_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_OPEN = "<turn "
_OPENED = ">\n"
_CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` so the text cannot be mistaken for a marker."""
    for char, entity in _ENTITIES:
        text = replace(text, lit(char), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for char, entity in reversed(_ENTITIES):
        text = replace(text, lit(entity), lit(char))
    return text


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type from a subset of :data:`PART_FIELDS`."""
    values = fields | {"type": lit(part_type)}
    return struct(
        *(
            values.get(name, lit(None)).cast(t).alias(name)
            for name, t in PART_FIELDS.items()
        )
    )


def _make_piece(
    kind: str, n_tokens: Column, text: Column | None = None, uri: Column | None = None
):
    """Build an output piece. An attachment's text is null until its placeholder is numbered."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes its token count.

    To support another model, change the rates or override a ``visit_`` method. An attachment with a
    missing or non-positive size counts as one patch, frame or page. Text token counts are estimates.
    """

    chars_per_token: float = 4.0
    patch_pixels: int = 28
    frames_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating null as text and unknown types as documents."""
        part_type = coalesce(lower(part["type"]), lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return an escaped text piece with an estimated token count."""
        text = sanitize_text(part["text"])
        return _make_piece(
            "text", ceil(F.length(text) / self.chars_per_token), text=escape(text)
        )

    def visit_image(self, part: Column) -> Column:
        """Return an image piece with one token per square patch."""
        n_cols, n_rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _make_piece("image", n_cols * n_rows, uri=part["uri"])

    def visit_audio(self, part: Column) -> Column:
        """Return an audio piece with one token per frame."""
        frames = finite_or_null(part["seconds"]) * self.frames_per_second
        return _make_piece("audio", _ceil_units(frames), uri=part["uri"])

    def visit_document(self, part: Column) -> Column:
        """Return a document piece with a fixed number of tokens per page."""
        return _make_piece(
            "document",
            _ceil_units(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount), lit(1))


def _turn_pieces(visitor: PartVisitor, loss_roles: Sequence[str]) -> Column:
    role = sanitize_text("role")
    open_tag = concat(lit(_OPEN), escape(role), lit(_OPENED))
    markers = [
        array(_make_piece("marker", lit(1), text)) for text in (open_tag, lit(_CLOSE))
    ]
    content = coalesce(transform("parts", visitor.visit), array())
    return transform(
        concat(markers[0], content, markers[1]),
        lambda piece: piece.withField(
            "loss", role.isin(*loss_roles) & (piece["kind"] == "text")
        ),
    )


def _with_placeholders(pieces: Column) -> Column:
    """Number a page's attachment placeholders, offset by the ``earlier`` attachment count."""

    def number_attachments(running_counts: Column) -> Column:
        def fill_placeholder(piece: Column, index: Column) -> Column:
            number = col("earlier") + running_counts[index + 1]
            placeholder = format_string("<%s %d>", piece["kind"], number)
            return piece.withField("text", coalesce(piece["text"], placeholder))

        return transform(pieces, fill_placeholder)

    is_attachment = transform(pieces["text"], lambda text: text.isNull().cast("int"))
    return let(running_totals(is_attachment), number_attachments)


def _with_offsets(pieces: Column) -> Column:
    def add_offsets(offsets: Column) -> Column:
        return transform(
            pieces,
            lambda p, i: p.withField("start", offsets[i]).withField(
                "end", offsets[i + 1]
            ),
        )

    return let(
        running_totals(transform(pieces["text"], lambda text: F.length(text))),
        add_offsets,
    )


def _with_pages(df: DataFrame, page_size: int) -> DataFrame:
    """Add each turn's ``page`` and the attachment count of preceding pages as ``earlier``."""
    short_df, long_df = split_into_pages(df, page_size)
    short_df = short_df.withColumn("earlier", lit(0).cast("long"))
    if long_df is None:
        return short_df
    count_expr = expr(
        "sum(size(filter(turn.pieces, piece -> piece.text IS NULL))) AS attached"
    )
    counts = add_running_total(
        long_df.groupBy("key", "page").agg(count_expr), "attached", ["page"], ["key"]
    )
    prior_counts = counts.selectExpr(
        "key", "page", "running_total - attached AS earlier"
    )
    return short_df.unionByName(long_df.join(prior_counts, ["key", "page"]))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Return one row per ``conv_id`` and zero-based ``segment`` of ``segment_turns`` turns, so very
    long conversations are distributed across rows and tasks. Placeholders are numbered across the
    whole conversation, so the concatenated text does not depend on the segment size. Each row has
    ``text``, ``n_turns``, ``n_tokens`` (with attachments expanded), ``loss_spans`` covering the
    text parts of ``loss_roles``, and ordered ``attachments``, each with ``kind``, ``uri`` and
    ``tokens``. Spans and attachments have a ``start`` and an exclusive ``end`` in code points.

    Null roles, text and parts are treated as empty. Null turn numbers sort last, and ties are
    broken by role and content. Duplicate rows are kept, and a null ``conv_id`` forms its own
    group. Long texts are not truncated.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        _turn_pieces(visitor, loss_roles).alias("pieces"),
    )
    keyed_turns = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    segments = (
        _with_pages(keyed_turns, segment_turns)
        .groupBy("key.conv_id", col("page").alias("segment"), "earlier")
        .agg(
            count("*").alias("n_turns"), sort_array(collect_list("turn")).alias("turns")
        )
    )
    pieces = let(let(flatten("turns.pieces"), _with_placeholders), _with_offsets)

    def select_pieces(condition: str, *fields: str) -> Column:
        filtered = expr(f"filter(pieces, piece -> {condition})")
        return transform(
            filtered, lambda p: struct(*(p[name].alias(name) for name in fields))
        )

    is_attachment = "piece.kind NOT IN ('marker', 'text')"
    return segments.withColumn("pieces", pieces).select(
        "conv_id",
        "segment",
        concat_ws("", "pieces.text").alias("text"),
        "n_turns",
        array_sum(col("pieces.tokens")).alias("n_tokens"),
        select_pieces("piece.loss", "start", "end").alias("loss_spans"),
        select_pieces(is_attachment, "kind", "uri", "tokens", "start", "end").alias(
            "attachments"
        ),
    )


def read_turns(text: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(_OPEN) + 1)), _OPENED, 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def extract_span_text(spans: Column, text: Column) -> Column:
    """Extract the spans from formatted text, unescape them and concatenate them in order."""

    def extract_span(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return unescape(substr(text, start.cast("int"), length.cast("int")))

    return concat_ws("", transform(spans, extract_span))


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the parsed turns and loss text for each ``conv_id``.

    Segments are parsed before the shuffle. Digests cannot be merged, so each conversation's parsed
    content is then collected into a single row, which Spark limits to 2 GB.
    """
    parsed_df = formatted_df.withColumn("turns", read_turns(col("text")))
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    segment = struct(
        "segment",
        concat_ws("", lines).alias("turns"),
        extract_span_text(col("loss_spans"), col("text")).alias("loss"),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(size("attachments")).alias("n_attachments"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    loss_text = concat_ws("", "segments.loss")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(concat_ws("", "segments.turns"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        *("formatted_chars", "n_tokens", "n_attachments"),
    )
