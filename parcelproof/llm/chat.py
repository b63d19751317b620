r"""Chat formatting for messages with typed parts, using only DataFrame functions.

A turn is rendered as ``<turn><role>user</role>What is this?\n<image/></turn>\n``. A visitor
renders each part as text or a placeholder, and parts are separated by newlines.

To prevent tag injection, any of these tags found in a text or role is escaped with a backslash,
as in ``<\/turn>``. Tags that already have backslashes get one more. All other text is unchanged,
so removing one backslash restores the original.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelproof.functions import case, derive, literal, project, summarize

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
PART_TYPES = ("text", "image", "audio", "document")

_OPEN_TURN = "<turn><role>"
_CLOSE_ROLE = "</role>"
_CLOSE_TURN = "</turn>\n"
_TAG_SUFFIX_PATTERN = r"(\\*/?(?:turn|role|image|audio|document)/?>)"

# Per-turn overhead: four tags, the role and a newline.
_TOKENS_PER_TURN = 6


def escape(text: str) -> str:
    return rf"regexp_replace(ifnull({text}, ''), r'<{_TAG_SUFFIX_PATTERN}', r'<\\$1')"


def unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\{_TAG_SUFFIX_PATTERN}', '<$1')"


@dataclass(frozen=True)
class PartVisitor:
    """Builds the SQL expression that renders a part. Override methods to support other models.

    Tokens are counted per patch for images, per second for audio and per page for documents.
    An attachment whose size is missing or not positive falls back to ``default_tokens``.
    Text is estimated at one token per word or symbol.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    default_tokens: int = 256

    def visit(self, part: str) -> str:
        """Return SQL for a struct of the part's ``type``, ``uri``, ``shown`` text and ``tokens``."""
        type_cases = [
            (f"{part}.type = '{t}'", getattr(self, f"visit_{t}")(part))
            for t in PART_TYPES
        ]
        uri_fallback = (f"{part}.uri IS NOT NULL", self.visit_document(part))
        return case([*type_cases, uri_fallback], otherwise=self.visit_text(part))

    def visit_text(self, part: str) -> str:
        tokens = rf"regexp_count(ifnull({part}.text, ''), r'[\p{{L}}\p{{N}}]+|\S')"
        return self._flat("text", "STRING(NULL)", escape(f"{part}.text"), tokens)

    def visit_image(self, part: str) -> str:
        patch_cols = f"ceil({part}.width / {self.patch_pixels})"
        patch_rows = f"ceil({part}.height / {self.patch_pixels})"
        return self._attachment(
            "image", part, f"greatest({patch_cols}, 0) * {patch_rows}"
        )

    def visit_audio(self, part: str) -> str:
        finite_seconds = f"IF(abs({part}.seconds) < 1e9, {part}.seconds, NULL)"
        return self._attachment(
            "audio", part, f"ceil({finite_seconds} * {self.tokens_per_second})"
        )

    def visit_document(self, part: str) -> str:
        return self._attachment(
            "document", part, f"{part}.pages * {self.tokens_per_page}L"
        )

    def _attachment(self, part_type: str, part: str, tokens: str) -> str:
        tokens_or_default = f"IF({tokens} > 0, {tokens}, {self.default_tokens})"
        return self._flat(
            part_type, f"{part}.uri", f"'<{part_type}/>'", tokens_or_default
        )

    @staticmethod
    def _flat(part_type: str, uri: str, text: str, tokens: str) -> str:
        fields = f"'{part_type}' AS type, {uri} AS uri, {text} AS shown, BIGINT({tokens}) AS tokens"
        return f"struct({fields})"


def to_text_messages(turns: DataFrame) -> DataFrame:
    """Convert turns with a plain ``text`` column to messages with a single text part."""
    part = f"CAST(struct('text', text, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    return project(turns, "conv_id", "turn", "role", parts=f"array({part})")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = 1024,
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, and ``parts`` of ``PART_SCHEMA``).

    Returns one row per conversation and ``segment`` (``turn div segment_turns``), which spreads
    very long conversations across rows and tasks. Pass ``None`` to disable segmentation.

    - ``formatted``: the rendered text of the segment's ``n_turns`` turns;
    - ``loss_spans``: the ``start`` and ``length``, in UTF-8 bytes, of ``trained_role`` content;
    - ``attachments``: ``turn``, ``type``, ``uri`` and ``tokens`` of each placeholder, in order;
    - ``expanded_tokens``: the estimated token count after expanding all placeholders.

    A null role, text, part or parts list is treated as empty. A part of unknown type is treated as
    a document if it has a URI, and as text otherwise. Null turns sort last, in a null segment, and
    null ids form one conversation. Duplicate turn numbers are all kept, ordered by role and
    content. Nothing is truncated, other columns are ignored, and empty input yields no rows.
    """
    segment = "0L" if segment_turns is None else f"turn div {segment_turns}"
    parts_expr = f"transform(coalesce(parts, array()), part -> {visitor.visit('part')})"
    rendered = project(
        messages.select("conv_id", "turn", "role", "parts"),
        *("conv_id", "turn", "role"),
        segment=segment,
        parts=parts_expr,
    )
    turns = project(
        rendered,
        *("conv_id", "segment", "turn", "role"),
        head=f"concat('{_OPEN_TURN}', {escape('role')}, '{_CLOSE_ROLE}')",
        content=r"array_join(parts.shown, '\n')",
        attachments=(
            "transform(filter(parts, part -> part.type != 'text'), "
            "part -> struct(turn, part.type AS type, part.uri AS uri, part.tokens AS tokens))"
        ),
        tokens=f"aggregate(parts, {_TOKENS_PER_TURN}L, (total, part) -> total + part.tokens)",
    )
    turn_bytes = f"(octet_length(head) + octet_length(content) + {len(_CLOSE_TURN)})"
    window = (
        "PARTITION BY conv_id, segment ORDER BY turn NULLS LAST, role NULLS LAST, content, "
        "attachments ROWS UNBOUNDED PRECEDING"
    )
    with_offsets = derive(
        turns, first_byte=f"sum({turn_bytes}) OVER ({window}) - {turn_bytes}"
    )

    def collect_ordered(value: str, where: str = "true") -> str:
        entry = f"IF({where}, struct(first_byte, {value} AS value), NULL)"
        return f"sort_array(collect_list({entry})).value"

    span = "struct(first_byte + octet_length(head) AS start, octet_length(content) AS length)"
    return summarize(
        with_offsets,
        ["conv_id", "segment"],
        n_turns="count(*)",
        formatted=f"array_join({collect_ordered(f'head || content || {literal(_CLOSE_TURN)}')}, '')",
        loss_spans=collect_ordered(span, where=f"role = {literal(trained_role)}"),
        attachments=f"flatten({collect_ordered('attachments')})",
        expanded_tokens="sum(tokens)",
    )


def parse_turns(formatted_col: str = "formatted") -> str:
    """Return SQL that parses a conversation into each turn's unescaped ``role`` and ``text``."""
    turns = (
        f"filter(split({formatted_col}, {literal(_CLOSE_TURN)}), turn -> turn != '')"
    )
    split_turn = (
        f"turn -> split(substring(turn, {len(_OPEN_TURN) + 1}), '{_CLOSE_ROLE}', 2)"
    )
    to_struct = (
        f"half -> struct({unescape('half[0]')} AS role, {unescape('half[1]')} AS text)"
    )
    return f"transform(transform({turns}, {split_turn}), {to_struct})"


def extract_masked_texts(
    formatted_col: str = "formatted", spans_col: str = "loss_spans"
) -> str:
    """Return SQL that extracts the unescaped text of each span in a conversation's loss mask."""
    text = unescape("STRING(substring(bytes, span.start + 1, span.length))")
    # The outer lambda lets the text be cast to binary once instead of once per span.
    return f"transform(array(BINARY({formatted_col})), bytes -> transform({spans_col}, span -> {text}))[0]"
