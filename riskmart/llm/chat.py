"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>``. A visitor renders each content part as escaped
text or as a placeholder, which the model's input pipeline later expands into the attachment's tokens.

Every special token starts with ``<|``. Escaping inserts a backslash after each ``<`` that could start one, so no text
or role can inject a turn or a placeholder, even across two parts. Removing those backslashes restores the original.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import (
    expand_struct,
    find_all,
    let,
    null_to_empty,
    make_struct,
    prefix_sums,
    total,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
    "tokens": "bigint",
}
_PAGE_SIZE = 256


def part(part_type: str, **values: Column) -> Column:
    """Build a content part struct with all ``PART_FIELDS``. Omitted fields are null."""
    values = {"type": F.lit(part_type), **values}
    return make_struct(
        **{
            name: values.get(name, F.lit(None)).cast(dtype)
            for name, dtype in PART_FIELDS.items()
        }
    )


def escape(text: Column) -> Column:
    """Escape text so that no special token can start in it. Null becomes an empty string."""
    return F.regexp_replace(null_to_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _make_piece(
    kind: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    return make_struct(
        kind=F.lit(kind),
        text=text,
        tokens=tokens.cast("long"),
        uri=F.lit(uri).cast("string"),
    )


def _ceil_units(amount: Column) -> Column:
    """Round up to whole units, defaulting to 1 for null or out-of-range values."""
    return F.when((amount > 0) & (amount < 2**31), F.ceil(amount)).otherwise(1)


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes its token count. Subclass it to support other models.

    A part's ``tokens`` field takes precedence when set. Otherwise the count is derived from an attachment's
    dimensions, duration or page count, or estimated from a text's byte length.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    bytes_per_token: float = 4.0

    def visit(self, content: Column) -> Column:
        """Dispatch on the part's type. A null type is treated as text, and an unknown type as a file attachment."""
        part_type = F.lower(F.coalesce(content["type"], F.lit("text")))
        return (
            F.when(part_type == "text", self.visit_text(content))
            .when(part_type == "image", self.visit_image(content))
            .when(part_type == "audio", self.visit_audio(content))
            .when(part_type == "document", self.visit_document(content))
            .otherwise(self.placeholder("file", content, F.lit(1)))
        )

    def visit_text(self, content: Column) -> Column:
        return _make_piece(
            "text",
            escape(content["text"]),
            F.coalesce(content["tokens"], self.estimate(content["text"])),
        )

    def visit_image(self, content: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_units(content[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", content, patch_cols * patch_rows)

    def visit_audio(self, content: Column) -> Column:
        return self.placeholder(
            "audio", content, _ceil_units(content["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, content: Column) -> Column:
        return self.placeholder(
            "document", content, _ceil_units(content["pages"]) * self.tokens_per_page
        )

    def placeholder(self, kind: str, content: Column, tokens: Column) -> Column:
        return _make_piece(
            kind,
            F.lit(f"<|{kind}|>"),
            F.coalesce(content["tokens"], tokens),
            content["uri"],
        )

    def estimate(self, text: Column) -> Column:
        return F.ceil(F.octet_length(null_to_empty(text)) / self.bytes_per_token)


def _build_turn_pieces(
    role: Column, parts: Column, visitor: PartVisitor, target_role: str
) -> Column:
    header = _make_piece(
        "mark",
        F.concat(F.lit(TURN_START), escape(role), F.lit(ROLE_END)),
        visitor.estimate(role) + 2,
    )
    content = F.coalesce(
        F.transform(parts, lambda content_part: visitor.visit(content_part)), F.array()
    )
    pieces = F.concat(
        F.array(header),
        content,
        F.array(_make_piece("mark", F.lit(TURN_END), F.lit(1))),
    )
    is_target = role == target_role
    return F.transform(
        pieces,
        lambda piece: piece.withField("loss", is_target & (piece["kind"] == "text")),
    )


def _assemble_pieces(pieces: Column) -> Column:
    def to_span(piece: Column, end: Column) -> Column:
        metadata = {name: piece[name] for name in ("kind", "uri", "tokens", "loss")}
        return make_struct(**metadata, start=end - F.length(piece["text"]), end=end)

    def build_result(spans: Column) -> Column:
        loss_pieces = F.filter(spans, lambda piece: piece["loss"])
        return make_struct(
            formatted=F.array_join(pieces["text"], ""),
            loss_spans=F.transform(
                loss_pieces,
                lambda piece: make_struct(start=piece["start"], end=piece["end"]),
            ),
            attachments=F.transform(
                F.filter(spans, lambda piece: ~piece["kind"].isin("mark", "text")),
                lambda piece: piece.dropFields("loss"),
            ),
            expanded_tokens=total(pieces["tokens"]),
        )

    end_offsets = prefix_sums(
        F.transform(pieces, lambda piece: F.length(piece["text"]))
    )
    return let(F.zip_with(pieces, end_offsets, to_span), build_result)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    segment_turns: int | None = 1024,
) -> DataFrame:
    """Format turns from ``conv_id``, ``turn``, ``role`` and ``parts`` (a :func:`part` array), ignoring other columns.

    Returns ``conv_id``, ``segment``, the ``formatted`` text, the ``loss_spans`` covering the text parts of
    ``target_role``, the ordered ``attachments`` (kind, uri, tokens and placeholder span) and the total
    ``expanded_tokens``. Spans are in code points, end exclusive. A new segment starts at each multiple of
    ``segment_turns``, which distributes very long conversations across tasks; None gives one row per conversation.

    Turns are sorted by number, nulls last (in segment 0), then by role and content. Duplicate rows are kept as turns.
    A null role, text or parts array is treated as empty. Rows with a null ``conv_id`` form a single conversation.
    """
    turn, role = F.col("turn"), null_to_empty("role")
    segment = (
        F.coalesce(F.floor(turn / segment_turns), F.lit(0))
        if segment_turns
        else F.lit(0).cast("long")
    )
    pieces = _build_turn_pieces(role, F.col("parts"), visitor, target_role)
    rendered = turns.select(
        "conv_id",
        segment.alias("segment"),
        make_struct(late=turn.isNull(), turn=turn, role=role, pieces=pieces).alias(
            "it"
        ),
    )
    sorted_pieces = F.flatten(F.sort_array(F.collect_list("it"))["pieces"])
    segments = rendered.groupBy("conv_id", "segment").agg(sorted_pieces.alias("pieces"))
    return segments.select(
        "conv_id", "segment", expand_struct(_assemble_pieces(F.col("pieces")))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``. Attachments remain placeholders."""

    def parse_turn(fields: Column) -> Column:
        return make_struct(
            role=unescape(fields[0]),
            text=unescape(F.substring_index(fields[1], TURN_END, 1)),
        )

    turns = F.array_remove(F.split(formatted, re.escape(TURN_START)), "")
    return F.transform(
        turns, lambda turn: let(F.split(turn, re.escape(ROLE_END)), parse_turn)
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, concatenated without a separator and unescaped."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = (span["start"] / _PAGE_SIZE).cast("int")
        length = span["end"] - span["start"]
        page_text = F.array_join(
            F.slice(pages, first_page + 1, (length / _PAGE_SIZE).cast("int") + 2), ""
        )
        return F.substring(page_text, span["start"] % _PAGE_SIZE + 1, length)

    # Split into pages: Spark scans from the start to find a code point, which is slow for many spans in a long text.
    text_pages = find_all(formatted, f"(?s).{{1,{_PAGE_SIZE}}}")
    return unescape(
        F.array_join(
            let(
                text_pages,
                lambda pages: F.transform(
                    spans, lambda span: extract_span(pages, span)
                ),
            ),
            "",
        )
    )
