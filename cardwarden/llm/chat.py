r"""Format conversations as training texts that are guaranteed to parse back into their turns.

Text containing a template marker could end its turn early or inject another. Every turn is
therefore rendered, parsed and compared with its source, with stronger escaping until it
round-trips. Escaping inserts a backslash after a marker's first character: ``</s>`` becomes
``<\/s>``, and an existing ``<\/s>`` becomes ``<\\/s>``. All other text is unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.columns import let

# Patterns allowed after a marker's first character: nothing, or any number of existing escapes.
_BARE, _ESCAPED = "", r"\\*+"


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``begin (open role middle text close)*``, where no field contains a marker."""

    begin: str = "<s>"
    open: str = "[INST]"
    middle: str = "[/INST]"
    close: str = "</s>"

    def __post_init__(self):
        markers = astuple(self)
        heads = {marker[:1] for marker in markers}
        tails = [marker[1:] for marker in markers]
        if not all(tails) or heads & set("".join(tails)) or "\\" in "".join(markers):
            raise ValueError(
                "markers need a head that is in no tail, a tail, and no backslash"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no marker may start with another")

    def render(self, turn: Column) -> Column:
        """Render one turn without escaping its ``role`` or ``text``."""
        opening, middle, closing = map(F.lit, (self.open, self.middle, self.close))
        return F.concat(opening, turn["role"], middle, turn["text"], closing)

    def parse(self, formatted: Column) -> Column:
        """Return the unescaped ``role`` and ``text`` of each turn, or null if malformed."""
        marker_regex = "|".join(map(re.escape, astuple(self)))

        def parse_turns(fields: Column) -> Column:
            num_turns = F.floor(F.size(fields) / 3).cast("int")
            expected = F.concat(
                F.lit(self.begin),
                F.repeat(F.lit(self.open + self.middle + self.close), num_turns),
            )
            actual = F.array_join(
                F.regexp_extract_all(formatted, F.lit(marker_regex), 0), ""
            )
            outside_turns = F.filter(fields, lambda _, i: (i == 0) | (i % 3 == 1))
            roles = F.filter(fields, lambda _, i: i % 3 == 2)
            parsed = F.transform(
                roles,
                lambda role, i: _turn_struct(
                    *map(self.unescape, (role, fields[3 * i + 3]))
                ),
            )
            return F.when(
                (actual == expected) & (F.array_join(outside_turns, "") == ""), parsed
            )

        return let(F.split(formatted, marker_regex), parse_turns)

    def safe(self, turn: Column) -> Column:
        """Return the turn with the minimal escaping needed for it to round-trip."""

        def keep_if_round_trips(candidate: Column) -> Column:
            parsed = self.parse(F.concat(F.lit(self.begin), self.render(candidate)))
            return F.when(parsed == F.array(turn), candidate)

        def escape_turn(infix: str) -> Column:
            fields = (turn["role"], turn["text"])
            return _turn_struct(
                *(F.regexp_replace(f, self._head(infix), r"$1\\") for f in fields)
            )

        candidates = (turn, escape_turn(_BARE), escape_turn(_ESCAPED))
        attempts = (let(candidate, keep_if_round_trips) for candidate in candidates)
        return F.coalesce(*attempts, F.raise_error("a turn could not be escaped"))

    def unescape(self, escaped: Column) -> Column:
        """Remove one level of marker escaping to recover the original text."""
        return F.regexp_replace(escaped, self._head(_ESCAPED) + r"\\", "$1")

    def _head(self, infix: str) -> str:
        """Build a regex capturing a marker's first character if ``infix`` and its tail follow."""
        heads = (
            f"{re.escape(m[0])}(?={infix}{re.escape(m[1:])})" for m in astuple(self)
        )
        return f"({'|'.join(heads)})"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per conversation: ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``turns_df`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls last, with ties broken by escaped role and text. Duplicate
    rows become repeated turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Empty input gives empty output. The spans cover the texts of
    ``trained_roles``, as code point offsets with ``stop`` exclusive.

    Turns are validated before the shuffle, but each conversation is collected into a single value.
    If that could be too large, set ``turns_per_part`` to emit one row per range of that many turn
    numbers; otherwise ``part`` is 0.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    escaped_df = turns_df.select(
        "conv_id",
        "turn",
        part.alias("part"),
        role.isin(*trained_roles).alias("is_trained"),
        let(_turn_struct(role, text), template.safe).alias("written"),
    )
    rendered = template.render(F.col("written"))
    window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "written"
    )
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets_df = escaped_df.withColumn(
        "end", len(template.begin) + F.sum(F.length(rendered)).over(frame)
    )

    stop = F.col("end") - len(template.close)
    span = F.struct(
        (stop - F.length("written.text")).alias("start"), stop.alias("stop")
    )
    texts = F.sort_array(F.collect_list(F.struct("end", rendered.alias("text"))))[
        "text"
    ]
    return offsets_df.groupBy("conv_id", "part").agg(
        F.concat(F.lit(template.begin), F.array_join(texts, "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
            "loss_spans"
        ),
    )


def compute_chat_digests(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of the ``format_chats`` output, for auditing it against the source.

    ``turns_sha256`` covers the parsed role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.
    """

    # Fixed-width UTF-32 lets a span be sliced without scanning the preceding text. The slice starts
    # one code point early, because decoding would strip a leading byte order mark.
    def extract_loss_text(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            byte_pos = 4 * span["start"] - 3
            num_bytes = 4 * (span["stop"] - span["start"] + 1)
            text = F.decode(F.substring(utf32_bytes, byte_pos, num_bytes), "UTF-32")
            return template.unescape(F.substr(text, F.lit(2)))

        return F.array_join(F.transform("loss_spans", extract_span), "")

    parsed_df = chats_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": let(F.encode("formatted", "UTF-32"), extract_loss_text),
        }
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
