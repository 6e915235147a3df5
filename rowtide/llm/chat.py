"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, and adjacent turns with the same role are merged
into one message. With the default template:

    <|im_start|>user
    first turn<|im_sep|>second turn of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

In roles and texts, ``&`` and the first character of every control string are escaped as numeric
entities such as ``&#60;``. This prevents input text from injecting a turn and lets ``parse_turns``
recover every original turn.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import let
from rowtide.operators.ordering import with_sliced_windows, sum_preceding
from rowtide.storage import materialize, materialize_with_metrics

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_TURN_ORDER = {
    "unnumbered": "int(turn IS NULL)",
    "number": "coalesce(turn, 0)",
    "role_start": "left(role, 32)",
    "text_start": "left(text, 32)",
    "tie": "xxhash64(role, text)",
}


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format. ``reserved`` lists additional control strings to escape."""

    opening: str = "<|im_start|>"
    between_turns: str = "<|im_sep|>"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.between_turns, self.closing)
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "a control string must not be empty or start like an escape"
            )
        if any(
            marker[0] in other[1:] or marker[0] == "\n"
            for marker in markers
            for other in markers
        ):
            raise ValueError(
                "a marker's first character must occur nowhere else in the format"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.between_turns, self.closing, *self.reserved)

    def escape(self, text: Column, *extra_controls: str) -> Column:
        for control in ("&", *self.controls, *extra_controls):
            text = F.replace(
                text, F.lit(control), F.lit(_to_html_entity(control[0]) + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in dict.fromkeys(
            [*(control[0] for control in self.controls), "\n", "&"]
        ):
            text = F.replace(text, F.lit(_to_html_entity(character)), F.lit(character))
        return text


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``: the ``start`` and
    ``end`` of the text of each turn included in the loss, as zero-based, end-exclusive code point
    offsets.

    Each conversation produces one row, with part 0. A conversation with more than
    ``turns_per_part`` rows is split, without truncation, into consecutive well-formed parts so that
    no single task has to hold it in memory. Those parts are flagged with ``is_split``.

    Null roles and texts are treated as empty strings, and null turn numbers sort last. Ties are
    broken by role and text prefixes and then by a hash. Duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Empty input returns no rows.
    """
    normalized_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sort_keys = (F.expr(key).alias(name) for name, key in _TURN_ORDER.items())
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys, "role", "text")))
    grouped_parts = _with_parts(normalized_df, turns_per_part).groupBy(
        "conversation.conv_id", "part", "is_split"
    )
    rendered = let(
        _build_segments(_merge_adjacent_turns(F.col("turns"), template), template),
        lambda segments: F.array(
            F.struct(
                F.array_join(segments["text"], "").alias("formatted"),
                _compute_loss_spans(segments).alias("loss_spans"),
            )
        ),
    )
    collected_df = grouped_parts.agg(sorted_turns.alias("turns"))
    return collected_df.select("conv_id", "part", F.inline(rendered), "is_split")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into its original turns, as an array of ``role``/``text`` structs."""

    def parse_message(message: Column) -> Column:
        content = F.substring_index(message, template.closing, 1)
        return let(
            F.split(content, "\n", 2),
            lambda role_and_body: F.transform(
                _split_on_marker(role_and_body[1], template.between_turns),
                lambda text: F.struct(
                    template.unescape(role_and_body[0]).alias("role"),
                    template.unescape(text).alias("text"),
                ),
            ),
        )

    messages = F.filter(
        _split_on_marker(formatted, template.opening), lambda _, idx: idx > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _split_on_marker(text: Column, marker: str) -> Column:
    return F.split(text, "".join(f"\\x{{{ord(character):x}}}" for character in marker))


def _with_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add ``part`` and ``is_split`` to each turn, ranking only the oversized conversations."""
    counts_df = df.groupBy("conversation").count()
    oversized_df, metrics = materialize_with_metrics(
        counts_df.filter(F.col("count") > part_size), rows=F.count("*")
    )
    unsplit_df = df.withColumns(
        {"part": F.lit(0).cast("long"), "is_split": F.lit(False)}
    )
    if not metrics["rows"]:
        return unsplit_df
    distinct_df = (
        df.join(oversized_df, "conversation", "left_semi").groupBy(*df.columns).count()
    )
    ranked_df = with_sliced_windows(
        materialize(
            distinct_df.withColumns(
                {name: F.expr(key) for name, key in _TURN_ORDER.items()}
            )
        ),
        ["conversation"],
        list(_TURN_ORDER),
        earlier=sum_preceding(F.col("count")),
    )
    # Duplicates of one row can span several parts.
    parts_sql = (
        f"sequence(earlier DIV {part_size}, (earlier + count - 1) DIV {part_size})"
    )
    copies_sql = f"least(earlier + count, (part + 1) * {part_size}) - greatest(earlier, part * {part_size})"
    split_df = (
        ranked_df.selectExpr("*", f"explode({parts_sql}) AS part", "true AS is_split")
        .repartition("conversation", "part")
        .selectExpr(*unsplit_df.columns, f"explode(sequence(1, {copies_sql})) AS copy")
    )
    return unsplit_df.join(oversized_df, "conversation", "left_anti").unionByName(
        split_df.drop("copy")
    )


def _merge_adjacent_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge adjacent same-role turns of a sorted array into messages (role and escaped texts)."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"].eqNullSafe(turn["role"])
        completed = F.slice(messages, 1, F.size(messages) - is_same_role.cast("int"))
        texts = F.when(is_same_role, last_message["texts"]).otherwise(F.array())
        texts = F.concat(texts, F.array(template.escape(turn["text"])))
        message = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(completed, F.array(message))

    return F.aggregate(turns, F.array().cast(_MESSAGES_SCHEMA), append_turn)


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Build the output's marker and text segments, flagging those included in the loss."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def build_message_segments(message: Column) -> Column:
        role = template.escape(message["role"], "\n")
        header = F.concat(F.lit(template.opening), role, F.lit("\n"))
        turn_segments = F.transform(
            message["texts"],
            lambda text, idx: F.array(
                make_segment(
                    F.when(idx == 0, header).otherwise(template.between_turns)
                ),
                make_segment(text, message["role"].isin(*template.trained_roles)),
            ),
        )
        return F.concat(
            F.flatten(turn_segments), F.array(make_segment(F.lit(template.closing)))
        )

    return F.flatten(F.transform(messages, build_message_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["place"] + F.length(segment["text"])
        span = F.array(F.struct(acc["place"].alias("start"), end.alias("end")))
        spans = F.when(segment["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("place"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("place"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
