"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one window: the system turn, as much of the preceding turns
as the history budget allows, then the span itself. Only assistant texts of
the span are learned from; in later windows the same texts are history.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside
roles and texts are broken up by a backslash, and backslashes are doubled, so
that a window can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.running import totals_before

BUDGET = 2048
HISTORY = 512
# Tokens that the markers and the role of a turn take.
TURN_TOKENS = 5
# Turn numbers whose rows are summed up together.
TURNS_PER_RANGE = 512

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Starts of this template's markers and whole control strings of other common ones.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """The text without control strings; :func:`unescape` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column) -> Column:
    """Tokens of a text as counted here: words, digits and other marks."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]"))


def _placed_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their ``tokens`` and ``before``, the tokens of the conversation's earlier turns."""
    turns = conversations.select(
        "conv_id",
        # Null ids make up one conversation, and joins need keys that are not null.
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns(
        {
            "tokens": (token_count(F.col("text")) + TURN_TOKENS).cast("long"),
            "range": F.coalesce(F.floor(F.col("turn") / TURNS_PER_RANGE), F.lit(-(2**62))),
        }
    )
    return totals_before(turns, "conv", "range", ["turn", "role", "text"], "tokens", "before")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per training window of each conversation.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Returns ``conv_id``, ``window`` (ascending, with
    gaps), ``formatted``, ``repeated_turns`` (how many turns at its start were
    in earlier windows) and ``loss_spans`` (``start`` from 0 and ``length`` of
    each text to learn from, in characters of ``formatted``).

    A window has at most ``budget`` tokens, except for a single turn or a
    system turn that leaves no room. The system turn is a conversation's first
    turn, if its role is ``system``. ``history`` is at most a quarter of the
    budget.

    Turns are ordered by ``turn``, null first, and turns with the same number
    by role and text. Null roles and texts count as empty; repeated rows are
    turns of their own. An empty table gives an empty result.
    """
    if history > budget // 4:
        raise ValueError("history can take at most a quarter of the budget")
    placed = _placed_turns(conversations)
    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    systems = placed.filter(is_system).select(
        "conv", F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens")
    )
    system_tokens = F.coalesce("system_tokens", F.lit(0))
    room = F.greatest(F.lit(budget - history) - system_tokens, F.lit(budget // 4))
    block_start = F.col("block") * F.col("room")
    crosses = (F.col("at") > block_start) & (F.col("at") + F.col("tokens") > block_start + F.col("room"))
    turns = (
        placed.join(systems.drop("system_text"), "conv", "left")
        # The system turn lies just before the others, which start at 0.
        .withColumns({"at": F.when(is_system, -1).otherwise(F.col("before") - system_tokens), "room": room})
        .withColumn("block", F.greatest(F.floor(F.col("at") / F.col("room")), F.lit(0)))
        # A turn that crosses a block's end has a span of its own, so no span is longer than a block.
        .withColumn("span", 2 * F.col("block") + F.when(crosses & ~is_system, 1).otherwise(0))
    )
    # A turn is history for spans that start soon after it: in its own block or the next one.
    starts = turns.groupBy("conv", "block").agg(
        *[F.min(F.when(F.col("span") % 2 == k, F.col("at"))).alias(f"start_{k}") for k in (0, 1)]
    )
    following = F.lead(F.struct("block", "start_0", "start_1")).over(Window.partitionBy("conv").orderBy("block"))
    starts = starts.withColumn("next", following).withColumn(
        "next", F.when(F.col("next.block") == F.col("block") + 1, F.col("next"))
    )
    spans = F.array(
        *[
            F.struct((2 * F.col("block") + i).alias("span"), start.alias("start"))
            for i, start in enumerate(
                [F.col("start_0"), F.col("start_1"), F.col("next.start_0"), F.col("next.start_1")]
            )
        ]
    )
    later = F.filter(
        spans, lambda s: (F.col("at") >= 0) & (s["start"] > F.col("at")) & (s["start"] - F.col("at") <= history)
    )
    uses = F.concat(F.array(F.col("span")), F.transform(later, lambda s: s["span"]))
    members = (
        turns.join(starts, ["conv", "block"])
        .withColumn("window", F.explode(uses))
        .groupBy("conv_id", "conv", "window")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("at", (F.col("window") > F.col("span")).alias("repeated"), "role", "text"))
            ).alias("turns")
        )
    )
    system = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(True).alias("repeated"), F.lit("system").alias("role"), F.col("system_text").alias("text"))
    whole = members.join(systems.drop("system_tokens"), "conv", "left").withColumn(
        "turns",
        F.when(
            F.col("system_text").isNotNull() & (F.element_at("turns", 1)["at"] >= 0),
            F.concat(F.array(system), F.col("turns")),
        ).otherwise(F.col("turns")),
    )

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.struct(
            head.alias("head"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & ~turn["repeated"]).alias("learned"),
        )

    def add_span(state: Column, piece: Column) -> Column:
        start, length = state["at"] + F.length(piece["head"]), F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(piece["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return whole.withColumn("pieces", F.transform("turns", written)).select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated_turns"),
        F.aggregate("pieces", none, add_span, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``turns`` (role and text) that are new in each, and ``learned`` texts."""
    marked = F.filter(F.split("formatted", r"<\|turn\|>"), lambda piece: piece != "")
    fresh = F.slice(marked, F.col("repeated_turns") + 1, F.greatest(F.size(marked), F.lit(1)))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        text = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def cut(span: Column) -> Column:
        return unescape(F.substring(F.col("formatted"), span["start"] + 1, span["length"]))

    return windows.select(
        "conv_id",
        "window",
        F.transform(fresh, read).alias("turns"),
        F.transform("loss_spans", cut).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, as counts and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` covers the texts to learn from with nothing
    between. A digest runs over the whole conversation in order, so one row
    holds it.
    """
    parts = F.array_sort(F.collect_list(F.struct("window", "turns", "learned", "formatted_chars"))).alias("parts")
    whole = read_windows(windows).groupBy("conv_id").agg(parts, F.sum("formatted_chars").alias("formatted_chars"))
    turns = F.flatten(F.col("parts.turns"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.flatten(F.col("parts.learned")), "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
