"""Render conversations with a chat template and validate them with a round-trip parse.

The grammar, with the default markers::

    conversation := "<s>" turn*
    turn         := "<<SYS>>" content "<</SYS>>" | "[INST]" content "[/INST]"
                  | "[ANSWER]" content "</s>"    | "[ROLE]" content "[SAYS]" content "[/ROLE]"
    content      := any text without a marker

Each turn is rendered unescaped, parsed back and compared with its source. On a mismatch, it is
retried at the next escaping level: first markers, then also anything that looks like an escape
sequence. Ordinary text is therefore never changed, and content cannot inject a turn. Escaping
replaces a marker's first character with a numeric character reference, as in ``&#91;INST]``.

The implementation uses only native Spark expressions and shuffles the texts once.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record, total
from codeassay.operators.partitioning import broadcast_if_small
from codeassay.sources.storage import materialize_with_metrics

# A conversation with more turns than this is too large for a single task.
TURNS_PER_PART = 10_000

_BLOCK_CHARS = 4_096
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a conversation and its turns.

    ``roles`` holds (role, opening marker, closing marker). The name of any other role is written
    between the first two markers of ``other_role``. The loss mask covers the content of
    ``trained_roles``.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [opener for _, opener, _ in self.roles] + [self.other_role[0]]
        if not self.roles or len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening marker of its own")
        if not all(re.fullmatch(r"[^&#;\d][^&]*", marker) for marker in self.markers):
            raise ValueError(
                "a marker can't be empty, hold '&', or start with '#', ';' or a digit"
            )
        if any(a != b and a in b for a in self.markers for b in self.markers):
            raise ValueError("no marker may be part of another")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (marker for _, *pair in self.roles for marker in pair)
        return sorted({self.begin, *self.other_role, *role_markers})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate rows of (conv_id, turn, role, text) into one training example per conversation.

    Returns ``conv_id``, ``text``, ``loss_spans`` (half-open code point offsets of the trained
    roles' contents), ``n_turns``, ``n_escaped``, ``recovered`` (the turns parsed from the full
    text) and ``round_trip`` (whether they equal the source). Other input columns are ignored.

    A null text or role is treated as empty. Turns are ordered by ``turn``, nulls last, then by role
    and text. Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.

    An example is a single value, so it must fit in a task. If one id can have millions of turns,
    set ``turns_per_part``: each range of that many turn numbers then becomes a separate example,
    numbered in ``part``.
    """
    keys = {"conv_id": F.col("conv_id")}
    if turns_per_part:
        keys["part"] = F.floor(F.col("turn") / turns_per_part)
    source = record(
        role=F.coalesce("role", F.lit("")), text=F.coalesce("text", F.lit(""))
    )
    rows = turns.select(
        *(key.alias(name) for name, key in keys.items()), "turn", source.alias("source")
    )
    rendered = rows.repartition(*keys).select(
        "*", F.inline(F.array(render_turn(F.col("source"), template)))
    )

    turn_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("turn"), "source")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = (
        F.sum(F.length("piece")).over(running_window)
        - F.length("piece")
        + len(template.begin)
    )
    turn = F.struct("start", "piece", "head_chars", "content_chars", "level", "source")
    conversations = (
        rendered.withColumn("start", start)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn(
            "text", F.concat(F.lit(template.begin), F.array_join("turns.piece", ""))
        )
        .withColumn("recovered", parse_chat(F.col("text"), template))
    )
    trained_turns = F.filter(
        "turns", lambda turn: turn.source.role.isin(*template.trained_roles)
    )
    return conversations.select(
        *keys,
        "text",
        F.transform(trained_turns, _content_span).alias("loss_spans"),
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.array_size(F.array_remove("turns.level", 0))
        .cast("bigint")
        .alias("n_escaped"),
        "recovered",
        F.col("recovered").eqNullSafe(F.col("turns.source")).alias("round_trip"),
    )


def split_conversations_by_length(
    turns: DataFrame, max_turns: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations of at most ``max_turns`` turns and longer ones (or None).

    Counting reads only ``conv_id`` and uses map-side partial aggregation.
    """
    long_counts = turns.groupBy("conv_id").count().where(F.col("count") > max_turns)
    ids, metrics = materialize_with_metrics(
        long_counts, "long-conversations", n_ids=F.count("*")
    )
    if not metrics["n_ids"]:
        return turns, None
    is_long = turns["conv_id"].eqNullSafe(ids["conv_id"])
    ids = broadcast_if_small(ids, _MAX_BROADCAST_IDS, row_bound=metrics["n_ids"])
    return turns.join(ids, is_long, "left_anti"), turns.join(ids, is_long, "left_semi")


def render_turn(source: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Render a (role, text) struct at the lowest escaping level that round-trips.

    Returns a struct of the rendered ``piece``, the lengths ``head_chars`` and ``content_chars``
    within it, and the escaping ``level``. A level is only tried if the previous one failed.
    """
    escapers = (
        _escape_none,
        _escape_markers,
        _escape_markers_and_escapes,
        _escape_every_character,
    )

    def check_round_trip(rendered: Column) -> Column:
        parsed = parse_chat(F.concat(F.lit(template.begin), rendered.piece), template)
        return F.when(parsed == F.array(source), rendered)

    *attempts, fallback = (
        let(
            record(
                role=escape(source.role, template), text=escape(source.text, template)
            ),
            partial(
                _wrap_with_markers, role=source.role, level=level, template=template
            ),
        )
        for level, escape in enumerate(escapers)
    )
    return F.coalesce(
        *(let(attempt, check_round_trip) for attempt in attempts), fallback
    )


def parse_chat(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a rendered conversation into unescaped (role, text) turns, or null if it is malformed.

    The text is tokenized by splitting before each marker. An opening marker determines which tokens
    must follow it, so parsing is unambiguous and takes linear time.
    """
    marker_re = "|".join(map(re.escape, template.markers))

    def lex(token: Column) -> Column:
        return let(
            F.regexp_extract(token, rf"\A(?:{marker_re})?", 0),
            lambda marker: record(
                marker=marker, content=F.substr(token, F.length(marker) + 1)
            ),
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf"(?s)(?:{marker_re}|.).*?(?={marker_re}|\z)"), 0
    )
    return let(F.transform(tokens, lex), lambda tokens: _parse_turns(tokens, template))


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Decode the escape sequences in one turn's content."""
    for character in _escaped_characters(template):
        content = F.replace(
            content, F.lit(_char_reference(character)), F.lit(character)
        )
    return content


def extract_masked_texts(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the unescaped text of each span in a loss mask.

    Seeking to a character offset in UTF-8 is a linear scan, so the text is split into blocks first.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            F.floor(offset / _BLOCK_CHARS) for offset in (span.start, span.end)
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        content = F.substr(
            block_text, span.start % _BLOCK_CHARS + 1, span.end - span.start
        )
        return unescape(content, template)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        blocks,
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )


def _parse_turns(tokens: Column, template: ChatTemplate) -> Column:
    """Parse a turn at each opening marker, returning null unless all tokens are consumed."""

    def parse_turn(token: Column, index: Column) -> Column:
        second = F.get(tokens, index + 1)
        third = F.get(tokens, index + 2)
        opener, separator, closer = template.other_role
        turn = F.when(
            (token.marker == opener)
            & (second.marker == separator)
            & _is_bare_marker(third, closer),
            record(
                role=unescape(token.content, template),
                text=second.content,
                tokens=F.lit(3),
            ),
        )
        for role, opener, closer in template.roles:
            turn = turn.when(
                (token.marker == opener) & _is_bare_marker(second, closer),
                record(role=F.lit(role), text=token.content, tokens=F.lit(2)),
            )
        return turn

    def finalize_turns(turns: Column) -> Column:
        all_consumed = total(turns.tokens) + 1 == F.array_size(tokens)
        return F.when(
            _is_bare_marker(F.get(tokens, 0), template.begin) & all_consumed,
            F.transform(
                turns, lambda t: record(role=t.role, text=unescape(t.text, template))
            ),
        )

    return let(
        F.filter(F.transform(tokens, parse_turn), lambda t: t.isNotNull()),
        finalize_turns,
    )


def _is_bare_marker(token: Column, marker: str) -> Column:
    return (token.marker == marker) & (token.content == "")


def _wrap_with_markers(
    escaped: Column, *, role: Column, level: int, template: ChatTemplate
) -> Column:
    """Wrap escaped content in the markers for ``role``."""
    opener, separator, closer = map(F.lit, template.other_role)
    prefix = F.concat(opener, escaped.role, separator)
    suffix = closer
    for name, opener, closer in template.roles:
        prefix = F.when(role == name, opener).otherwise(prefix)
        suffix = F.when(role == name, closer).otherwise(suffix)
    return record(
        piece=F.concat(prefix, escaped.text, suffix),
        head_chars=F.length(prefix),
        content_chars=F.length(escaped.text),
        level=F.lit(level),
    )


def _content_span(turn: Column) -> Column:
    start = turn.start + turn.head_chars
    return record(start=start, end=start + turn.content_chars)


def _escaped_characters(template: ChatTemplate) -> list[str]:
    """Return the escapable characters, ending with the ampersand, which must be unescaped last."""
    return [*sorted({marker[0] for marker in template.markers}), "&"]


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_none(content: Column, template: ChatTemplate) -> Column:
    return content


def _escape_markers(content: Column, template: ChatTemplate) -> Column:
    for marker in template.markers:
        content = F.replace(
            content, F.lit(marker), F.lit(_char_reference(marker[0]) + marker[1:])
        )
    return content


def _escape_markers_and_escapes(content: Column, template: ChatTemplate) -> Column:
    suffixes = "|".join(
        _char_reference(char)[1:] for char in _escaped_characters(template)
    )
    return _escape_markers(
        F.regexp_replace(content, f"&(?={suffixes})", _char_reference("&")), template
    )


def _escape_every_character(content: Column, template: ChatTemplate) -> Column:
    """Escape all escapable characters, as a fallback when markers can span a content boundary."""
    for character in reversed(_escaped_characters(template)):
        content = F.replace(
            content, F.lit(character), F.lit(_char_reference(character))
        )
    return content
