"""Format chat turns with typed content parts as training text with a loss mask.

A visitor flattens each turn's text, image, audio and document parts. Each attachment becomes a
placeholder in the text, with metadata recording its URI and the number of tokens it will expand
to. All formatting uses native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from playmart.llm.expressions import extract_spans, let, record, total, sanitize_text
from playmart.operators.joins import (
    null_safe_join,
    alias_columns,
    with_group_aggregates,
)
from playmart.operators.numbering import number_in_order
from playmart.session import scratch_table

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT_SCHEMA = "struct<start:bigint,type:string,uri:string,tokens:bigint>"

TURNS_PER_SEGMENT = 512


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that mark a conversation, its turns and its attachments.

    Control strings in content are escaped by inserting a backslash after the first character, even
    if backslashes are already there. This prevents control token injection and leaves other text
    unchanged. Removing one backslash restores the original.

    Attributes:
        reserved: Additional strings that a tokenizer might interpret as control tokens.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        controls = self.controls
        special_chars = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or special_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped after its first character"
                )
        for prefix, other in permutations(controls, 2):
            if other.startswith(prefix):
                raise ValueError(
                    f"{prefix!r} cannot be told from the start of {other!r}"
                )

    @property
    def controls(self) -> list[str]:
        *markers, reserved = astuple(self)
        return sorted([*markers, *(set(reserved) - set(markers))])

    def _opener(self) -> str:
        """Build a regex matching the first character of any escaped or unescaped control string."""
        alternatives = []
        for first_char, controls in groupby(self.controls, lambda control: control[0]):
            suffixes = "|".join(rf"\Q{control[1:]}\E" for control in controls)
            alternatives.append(rf"\Q{first_char}\E(?=\\*+(?:{suffixes}))")
        return f"({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener() + r"\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Override a method to match another model's encoder.

    Missing or non-positive sizes default to ``default_side`` pixels, ``default_seconds`` or one
    page. Parts with a null or unrecognized type are treated as text.
    """

    template: ChatTemplate = ChatTemplate()
    patch_side: int = 28
    max_side: int = 1344
    default_side: int = 448
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct with the part's ``text``, or its ``placeholder`` and ``tokens`` count."""
        return (
            when(
                part.type == "image",
                _build_attachment(self.template.image, self.image(part)),
            )
            .when(
                part.type == "audio",
                _build_attachment(self.template.audio, self.audio(part)),
            )
            .when(
                part.type == "document",
                _build_attachment(self.template.document, self.document(part)),
            )
            .otherwise(
                record(text=self.text(part), placeholder=lit(None), tokens=lit(None))
            )
        )

    def text(self, part: Column) -> Column:
        return sanitize_text(part.text)

    def image(self, part: Column) -> Column:
        """Count one token per patch after downscaling the image to fit within ``max_side``."""
        width, height = (
            _positive_or_default(part[side], self.default_side)
            for side in ("width", "height")
        )
        longest_side = greatest(width, height, lit(self.max_side))
        patch_cols, patch_rows = (
            ceil(side * self.max_side / (longest_side * self.patch_side))
            for side in (width, height)
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_default(part.seconds, self.default_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _positive_or_default(part.pages, 1) * self.tokens_per_page


def _positive_or_default(size: Column, default: int) -> Column:
    return when((size > 0) & (size < 2**31), size.cast("double")).otherwise(default)


def _build_attachment(placeholder: str, token_count: Column) -> Column:
    return record(
        text=lit(""), placeholder=lit(placeholder), tokens=token_count.cast("bigint")
    )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    null_fields = dict.fromkeys(
        ("uri", "width", "height", "seconds", "pages"), lit(None)
    )
    return array(record(type=lit("text"), text=text, **null_fields).cast(PART_SCHEMA))


def flatten_parts(parts: Column, visitor: PartVisitor) -> Column:
    """Flatten a turn into an escaped ``body`` and ``attachments`` with ``start`` offsets into it.

    Adjacent text parts are concatenated before escaping to catch control strings that span parts.
    """

    def flush_pending(acc: Column) -> Column:
        return concat(acc.body, visitor.template.escape(acc.pending))

    def append_attachment(
        acc: Column, part: Column, rendered: Column, body: Column
    ) -> Column:
        start = length(body).cast("bigint")
        attachment = record(
            start=start, type=part.type, uri=part.uri, tokens=rendered.tokens
        )
        return record(
            body=concat(body, rendered.placeholder),
            pending=lit(""),
            attachments=concat(acc.attachments, array(attachment)),
        )

    def append_part(acc: Column, part: Column, rendered: Column) -> Column:
        with_text = record(
            body=acc.body,
            pending=concat(acc.pending, rendered.text),
            attachments=acc.attachments,
        )
        with_attachment = let(
            flush_pending(acc),
            lambda body: append_attachment(acc, part, rendered, body),
        )
        return when(rendered.placeholder.isNull(), with_text).otherwise(with_attachment)

    empty_attachments = array().cast(f"array<{ATTACHMENT_SCHEMA}>")
    return aggregate(
        coalesce(parts, array()),
        record(body=lit(""), pending=lit(""), attachments=empty_attachments),
        lambda acc, part: let(
            visitor.visit(part), lambda rendered: append_part(acc, part, rendered)
        ),
        lambda acc: record(body=flush_pending(acc), attachments=acc.attachments),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Returns one row per ``conv_id`` and ``segment``. Segments are numbered from 0 and hold at most
    ``turns_per_segment`` turns, so a typical conversation is one row and a very long one is spread
    across tasks. Concatenating the segment texts in order yields the formatted conversation.

    * ``text`` and ``n_turns``: the formatted turns and the turn count.
    * ``loss_spans``: ``start`` and ``end`` offsets in ``text`` of content from ``trained_roles``.
    * ``attachments``: ``start``, ``type``, ``uri`` and ``tokens`` of each placeholder, in order.
    * ``attachment_tokens``: the total number of tokens that the placeholders expand to.

    Turns are ordered by ``turn`` (nulls last), then by role and content. Duplicates are preserved.
    A null role, text, part or parts array is treated as empty, and rows with a null ``conv_id``
    form one conversation. Nothing is truncated, other columns are ignored, and empty input yields
    an empty result.
    """
    flattened = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        flatten_parts(col("parts"), visitor).alias("content"),
    )
    template = visitor.template
    segment_key = ["conv_id", "segment"]
    content = col("content")
    turn_window = Window.partitionBy(segment_key).orderBy(flattened.columns[1:])
    is_first_turn = (col("segment") == 0) & (row_number().over(turn_window) == 1)
    header = concat(
        when(is_first_turn, template.begin + template.turn_start).otherwise(
            template.turn_start
        ),
        template.escape(col("role")),
        lit(template.content_start),
    )
    prior_turns_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    body_start = zeroifnull(F.sum(length("text")).over(prior_turns_window)) + length(
        "header"
    )
    with_offsets = (
        _assign_segments(flattened, turns_per_segment)
        .withColumn("header", header)
        .withColumn("text", concat("header", content.body, lit(template.turn_end)))
        .withColumn("start", body_start)
    )
    sorted_turns = sort_array(collect_list(struct("start", "text", "role", "content")))
    return (
        with_offsets.groupBy(segment_key)
        .agg(sorted_turns.alias("turns"))
        .select(*segment_key, *_concat_turns(col("turns"), trained_roles))
        .withColumn("attachment_tokens", total(col("attachments.tokens")))
    )


def _assign_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Assign each turn a ``segment``. Only turns in oversized conversations need to be ranked."""
    conv_key = ["conv_id"]
    turn_counts = turns.groupBy(conv_key).count()
    oversized_ids = scratch_table(
        turn_counts.filter(col("count") > turns_per_segment).select(conv_key)
    )
    if oversized_ids.isEmpty():
        return turns.withColumn("segment", expr("0L"))
    ranked = number_in_order(
        null_safe_join(turns, oversized_ids, conv_key, "left_semi"), "place"
    )
    multi_segment_turns = with_group_aggregates(
        ranked, conv_key, first_place=F.min("place")
    ).select(
        *turns.columns,
        expr(f"(place - first_place) div {turns_per_segment} AS segment"),
    )
    single_segment_turns = null_safe_join(turns, oversized_ids, conv_key, "left_anti")
    return single_segment_turns.withColumn("segment", expr("0L")).unionByName(
        multi_segment_turns
    )


def _concat_turns(turns: Column, trained_roles: Sequence[str]) -> list[Column]:
    def get_body_span(turn: Column) -> Column:
        return record(start=turn.start, end=turn.start + length(turn.content.body))

    def shift_attachment_offsets(turn: Column) -> Column:
        return transform(
            turn.content.attachments,
            lambda attachment: attachment.withField(
                "start", turn.start + attachment.start
            ),
        )

    trained_turns = F.filter(turns, lambda turn: turn.role.isin(list(trained_roles)))
    return alias_columns(
        text=array_join(turns.text, ""),
        n_turns=F.size(turns).cast("bigint"),
        loss_spans=transform(trained_turns, get_body_span),
        attachments=flatten(transform(turns, shift_attachment_offsets)),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, template.content_start, 1)
        remainder = substring_index(turn, template.content_start, -1)
        body = substring_index(remainder, template.turn_end, 1)
        return record(role=template.unescape(role), text=template.unescape(body))

    chunks = split(text, rf"\Q{template.turn_start}\E")
    return transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return transform(
        extract_spans(text, loss_spans), lambda span_text: template.unescape(span_text)
    )


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute hashes and counts to validate against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover all text in the loss spans. Partial SHA-256 hashes cannot be merged,
    so unlike the formatting step, this report collects each conversation into a single row.
    """
    text, newline = col("text"), lit("\n")
    lines = transform(
        parse_turns(text, template),
        lambda turn: concat(turn.role, newline, turn.text, newline),
    )
    loss_text = array_join(extract_loss_texts(text, col("loss_spans"), template), "")
    parsed_segment = record(segment=col("segment"), lines=lines, loss=loss_text)
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_segment)).alias("segments"),
        F.sum(length(text)).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    all_lines = flatten("segments.lines")
    all_loss_text = array_join("segments.loss", "")
    digest_cols = alias_columns(
        n_turns=F.size(all_lines).cast("bigint"),
        turns_sha256=sha2(array_join(all_lines, ""), 256),
        loss_chars=length(all_loss_text).cast("bigint"),
        loss_sha256=sha2(all_loss_text, 256),
    )
    return conversations.select("conv_id", *digest_cols, *conversations.columns[2:])
