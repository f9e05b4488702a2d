"""Repair conversations so that an optional system turn is followed by alternating user and assistant turns.

Each conversation is reduced to a signature with one symbol per turn. Each distinct signature is solved in
``turn_automaton``, and its edits are joined back to the turns. Turns are sorted in balanced ranges and aggregated
in chunks, so only a long conversation's signature and edits are ever collected in one place, never its texts.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.general import map_code_to_label
from tierhouse.llm import turn_automaton as automaton
from tierhouse.llm.batches import map_partition_rows
from tierhouse.llm.corpus import normalized_text
from tierhouse.llm.turn_automaton import (
    BLANK,
    DUPLICATE,
    ROLES,
    SOUND,
    SYMBOLS,
    TRUNCATED,
    EditCosts,
)
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.membership import with_bloom_match
from tierhouse.operators.reports import with_position
from tierhouse.runtime import materialize, temporary_stages

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
ROLE_INITIALS = {"s": automaton.SYSTEM, "u": automaton.USER, "a": automaton.ASSISTANT}
TURNS_PER_CHUNK = 4096
# Range partitioning uses a prefix of this many characters; sorting still uses the full key.
_BOUND_CHARACTERS = 64


class Repair(NamedTuple):
    """A per-conversation fault report and the repaired turns.

    ``report`` has ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``, and ``turns``
    has ``(conv_id, turn, role, text, edit)``, renumbered from 0.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = TURNS_PER_CHUNK
) -> Repair:
    """Detect faults in ``(conv_id, turn, role, text)`` rows and repair each conversation with minimum-cost edits.

    A turn gets the first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier
    turn) or ``truncated`` (ends mid-sentence). ``illegal`` counts invalid role transitions, with roles
    identified by their first letter, and ``gaps`` counts missing numbers between the first and last
    turn. ``audit`` is the edit script: Keep, Rerole, Insert (an empty turn) and Delete, which is mandatory
    for blank and duplicate turns. Cost ties are broken by taking the first script in ASCII order.

    Null roles and texts are treated as empty, and texts of any length are processed in full. Null turn numbers
    sort first, and ties are broken by role and then text. A repeated row counts as a duplicate. Rows with a
    null ``conv_id`` form one conversation. Empty input returns no rows, and extra columns are ignored.
    """
    role = F.coalesce(F.make_valid_utf8(F.col("role").cast("string")), F.lit(""))
    conversation = F.struct(F.col("conv_id").cast("bigint").alias("conv_id"))
    df = turns.select(
        conversation, F.col("turn").cast("bigint"), role, normalized_text()
    )
    df = df.toDF("conversation", "turn", "role", "text")
    df = df.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )
    with temporary_stages() as retain:
        indexed = _deduplicate_and_index_turns(df)
        signatures = materialize(_signatures(indexed, piece_turns))
        solutions = retain(
            materialize(
                skew_aware_join(
                    signatures,
                    _solve_distinct_signatures(signatures, costs),
                    "signature",
                    row_key="first",
                )
            )
        )
        existing_turns, source_digests = _planned_turns(solutions).filter(
            "edit != 'I'"
        ), indexed.select("position", "digest")
        existing_turns = retain(
            materialize(
                existing_turns.join(source_digests, "position").drop("position")
            )
        )

    texts = df.dropDuplicates(["conversation", "digest"]).select(
        "conversation", "digest", "role", "text"
    )
    retained_turns = existing_turns.join(
        texts.hint("merge"), ["conversation", "digest"]
    ).selectExpr(
        "conversation.conv_id",
        "turn",
        "if(edit = 'K', role, due_role) AS role",
        "text",
        "edit",
    )
    inserted_turns = _planned_turns(solutions).filter("edit = 'I'")
    inserted_turns = inserted_turns.selectExpr(
        "conversation.conv_id", "turn", "due_role", "''", "edit"
    )
    return Repair(_report(solutions), retained_turns.union(inserted_turns))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)`` for each repaired conversation, hashing its ``role:text`` lines incrementally."""

    def hash_conversations(lines: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, line in group:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = sorted_turns.selectExpr(
        "conv_id", "binary(concat(role, ':', text)) AS line"
    )
    return map_partition_rows(
        lines, hash_conversations, "conv_id bigint, sha256 string"
    )


def _deduplicate_and_index_turns(df: DataFrame) -> DataFrame:
    """Deduplicate turns and add their global ``position``, number of ``copies`` and row-level ``fault``.

    Text is included as a sort tiebreaker only for rows that may share a turn number and role.
    """
    turn_key = ["conversation", "turn", "role"]
    duplicate_keys = materialize(df.groupBy(*turn_key).count().filter("count > 1"))
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = map_code_to_label(
        last_char, {"": BLANK} | dict.fromkeys(SENTENCE_ENDS, SOUND), TRUNCATED
    ).alias("fault")
    tiebreaker = F.when(F.col("may_tie"), F.col("text")).alias("tied_text")
    projected = with_bloom_match(df, duplicate_keys, turn_key, "may_tie").select(
        *turn_key, "digest", tiebreaker, fault
    )
    deduplicated = materialize(
        projected.groupBy(*projected.columns).agg(F.count("*").alias("copies"))
    )
    deduplicated = deduplicated.withColumn(
        "bound", F.left("tied_text", F.lit(_BOUND_CHARACTERS))
    )
    return with_position(
        deduplicated, [*turn_key, "bound"], then_by=["tied_text"]
    ).drop("bound", "tied_text")


def _signatures(indexed: DataFrame, piece_turns: int) -> DataFrame:
    """Return ``(conversation, first, signature, gaps)``. Extra copies of a duplicate row use uppercase symbols."""

    def to_symbol(fault: Column) -> Column:
        role = map_code_to_label(
            F.left("role", F.lit(1)), ROLE_INITIALS, automaton.OTHER_ROLE
        )
        return F.substring(F.lit(SYMBOLS), fault * len(ROLES) + role + 1, 1)

    counts = indexed.groupBy("conversation", "digest").agg(
        F.min("position").alias("seen_at"), F.count("*").alias("times")
    )
    duplicates = materialize(counts.filter("times > 1").drop("times"))
    duplicate_symbol = to_symbol(
        F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    )
    row_symbol = F.when(
        F.col("position") > F.col("seen_at"), duplicate_symbol
    ).otherwise(to_symbol(F.col("fault")))
    symbols = F.concat(
        row_symbol,
        F.repeat(F.upper(duplicate_symbol), (F.col("copies") - 1).cast("int")),
    ).alias("symbols")
    chunk_summary = F.struct(
        F.min("position").alias("first"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", symbols)))["symbols"], ""
        ).alias("symbols"),
        F.min("turn").alias("lowest"),
        F.max("turn").alias("highest"),
        F.size(F.collect_set("turn")).alias("numbers"),
    )
    chunks = (
        skew_aware_join(
            indexed, duplicates, ["conversation", "digest"], row_key="position"
        )
        .groupBy("conversation", F.expr(f"position DIV {piece_turns}"))
        .agg(chunk_summary.alias("piece"))
    )
    gaps_expr = "decimal_span + 1 - numbers + size(filter(pieces, (one, at) -> one.lowest = get(pieces, at - 1).highest))"
    return (
        chunks.groupBy("conversation")
        .agg(
            F.sort_array(F.collect_list("piece")).alias("pieces"),
            F.sum("piece.numbers").alias("numbers"),
            (
                F.max("piece.highest").cast("decimal(20,0)") - F.min("piece.lowest")
            ).alias("decimal_span"),
        )
        .selectExpr(
            "conversation",
            "pieces[0].first AS first",
            "array_join(pieces.symbols, '') AS signature",
            f"bigint(least(coalesce({gaps_expr}, 0), {2**63 - 1})) AS gaps",
        )
    )


def _solve_distinct_signatures(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Materialize ``(signature, cost, audit, sources)`` for each distinct signature.

    Range partitioning on reversed signatures gives each task whole branches of the word graph. Tasks
    share only the nodes on the boundary between their ranges.
    """
    distinct = (
        signatures.select("signature")
        .distinct()
        .withColumn("suffixes", F.lower(F.reverse("signature")))
    )
    partitioned = distinct.repartitionByRange(
        F.left("suffixes", F.lit(_BOUND_CHARACTERS))
    ).sortWithinPartitions("suffixes")
    schema = "signature string, cost bigint, audit string, sources array<int>"
    return materialize(map_partition_rows(partitioned, partial(_solve, costs), schema))


def _solve(costs: EditCosts, signatures: Iterator[tuple]) -> Iterator[tuple]:
    """Solve each signature. ``sources`` maps each repaired turn to its 1-based distinct row, or 0 if inserted."""
    graph = automaton.SuffixAutomaton(costs)
    for signature, suffixes in signatures:
        cost, edit_script = graph.solve(suffixes)
        row_numbers = accumulate(int(symbol.islower()) for symbol in signature)
        edit_sources = (
            (edit, 0 if edit == "I" else next(row_numbers)) for edit in edit_script
        )
        yield signature, cost, edit_script, [
            row_number for edit, row_number in edit_sources if edit != "D"
        ]


def _planned_turns(solutions: DataFrame) -> DataFrame:
    """Return ``(conversation, turn, edit, position, due_role)`` per repaired turn. Repairs end on an assistant turn."""
    explode_expr = "posexplode(arrays_zip(sources, regexp_extract_all(audit, '[^D]', 0))) AS (turn, plan)"
    return solutions.selectExpr(
        "conversation", "first", "size(sources) AS length", explode_expr
    ).selectExpr(
        "conversation",
        "bigint(turn) AS turn",
        "plan.`1` AS edit",
        "first + plan.sources - 1 AS position",
        "if((length - turn) % 2 = 1, 'assistant', 'user') AS due_role",
    )


def _report(solutions: DataFrame) -> DataFrame:
    def count_faults(fault: int) -> Column:
        symbols = SYMBOLS[fault * len(ROLES) : (fault + 1) * len(ROLES)]
        return F.regexp_count("signature", F.lit(f"(?i)[{symbols}]")).cast("bigint")

    system, user, assistant = (
        f"[{SYMBOLS[role :: len(ROLES)]}]" for role in ROLE_INITIALS.values()
    )
    valid_transitions = F.regexp_count(
        "signature",
        F.lit(f"(?i)(?:{system}|{assistant})(?={user})|{user}(?={assistant})"),
    )
    return solutions.select(
        "conversation.conv_id",
        "gaps",
        count_faults(BLANK).alias("blank"),
        count_faults(DUPLICATE).alias("duplicate"),
        count_faults(TRUNCATED).alias("truncated"),
        (F.length("signature") - 1 - valid_transitions).cast("bigint").alias("illegal"),
        "cost",
        "audit",
    )
