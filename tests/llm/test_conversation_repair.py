"""Test conversation repair against an exhaustive search of edit sequences. All conversations are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, rows
from tierhouse.llm.conversation_repair import repair_conversations, transcript_digests
from tierhouse.llm.turn_automaton import SYMBOLS, EditCosts, SuffixAutomaton

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
FAULTS = (None, "truncated", "blank", "duplicate")


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[tuple]]:
    """Find the cheapest valid edit sequence for ``(role, text, fault)`` turns, breaking ties lexicographically."""
    frontier = [(0, "", 0, [])]
    while True:
        cost, audit, num_consumed, repaired_turns = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if num_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        transitions = [
            (costs.insert, "I", [(role, "")]) for role in ("user", "assistant")
        ]
        if num_consumed < len(turns):
            role, text, fault = turns[num_consumed]
            transitions.append((costs.delete, "D", []))
            if fault in FAULTS[:2]:
                penalty = costs.truncated * (fault == "truncated")
                transitions.append((penalty, "K", [(role, text)]))
                transitions += [
                    (penalty + costs.rerole, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    num_consumed + (edit != "I"),
                    repaired_turns + new_turns,
                ),
            )


def reference_repair(
    input_rows: list[tuple], conv_id: int | None
) -> tuple[tuple, list[tuple]]:
    """Return the expected report row and repaired ``(role, text)`` turns for one conversation."""
    conv_rows = sort_rows(
        (turn, role or "", text or "")
        for row_conv_id, turn, role, text in input_rows
        if row_conv_id == conv_id
    )
    turns = []
    for _, role, text in conv_rows:
        stripped_text = re.sub("[ \t-\r]", "", text)
        is_duplicate = (role, text) in [turn[:2] for turn in turns]
        turn_faults = (
            ["blank"] * (not stripped_text)
            + ["duplicate"] * is_duplicate
            + ["truncated"] * (stripped_text[-1:] not in [*".!?"])
        )
        turns.append((role, text, (turn_faults or [None])[0]))
    turn_numbers = {turn for turn, _, _ in conv_rows} - {None}
    faults = [turn[2] for turn in turns]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired_turns = find_min_cost_repair(turns)
    return (
        conv_id,
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), repaired_turns


def transcript_digest(turns: list[tuple]) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def assert_repair_matches_reference(repair, input_rows: list[tuple]) -> None:
    expected = [
        reference_repair(input_rows, conv_id)
        for conv_id in {row[0] for row in input_rows}
    ]
    assert rows(repair.report) == sort_rows(report for report, _ in expected)
    assert rows(repair.turns) == sort_rows(
        (report[0], turn_number, *turn, edit)
        for report, repaired_turns in expected
        for turn_number, (turn, edit) in enumerate(
            zip(repaired_turns, report[-1].replace("D", ""))
        )
    )
    digests = [
        (report[0], transcript_digest(repaired_turns))
        for report, repaired_turns in expected
        if repaired_turns
    ]
    assert rows(transcript_digests(repair.turns)) == sort_rows(digests)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_automaton_solves_short_signatures_optimally_with_one_node_per_suffix(costs):
    turn_by_symbol = dict(
        zip(
            SYMBOLS,
            (
                (role, "", fault)
                for fault in FAULTS
                for role in ("system", "user", "assistant", "x")
            ),
        )
    )
    signatures = sorted(
        "".join(symbols)
        for length in range(4)
        for symbols in product(SYMBOLS, repeat=length)
    )
    automaton = SuffixAutomaton(costs)
    for reversed_signature in signatures:
        assert (
            automaton.solve(reversed_signature)
            == find_min_cost_repair(
                [turn_by_symbol[symbol] for symbol in reversed(reversed_signature)],
                costs,
            )[:2]
        )
    assert automaton.nodes == len(signatures)


def test_repair_matches_hand_computed_results(spark):
    input_rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because. \n"),
    ]
    input_rows += [
        (2, 0, "user", "Hello!"),
        (2, 3, "user", "Hi."),
        (2, 4, "user", "Hello!"),
        (2, 5, "user", "And th"),
    ]
    input_rows += [
        (3, 7, "assistant", "Done."),
        (4, 0, "system", "Alone."),
        (5, None, None, None),
    ]
    repair = repair_conversations(documents(spark, input_rows, COLUMNS))
    assert rows(repair.report) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 0, 1, 1, 3, 11, "KRDD"),
        (3, 0, 0, 0, 0, 0, 3, "IK"),
        (4, 0, 0, 0, 0, 0, 4, "D"),
        (5, 0, 1, 0, 0, 0, 4, "D"),
    ]
    assert rows(repair.turns.filter("conv_id > 1")) == [
        (2, 0, "user", "Hello!", "K"),
        (2, 1, "assistant", "Hi.", "R"),
        (3, 0, "user", "", "I"),
        (3, 1, "assistant", "Done.", "K"),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts_across_chunks(
    spark, without_broadcasts
):
    rng = random.Random(0)
    long_text = generate_text(1, 20_000)
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "", None]
    texts = [
        None,
        "",
        " \x0b\n",
        "\xa0",
        "Yes.",
        "No!\t",
        "Why?",
        "Cut",
        "句号。",
        f"{long_text} a.",
        f"{long_text} b.",
    ]
    input_rows = [
        (
            conv_id,
            rng.choice([None, -1, 0, 1, 2, 5, 2**40]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 5))
    ]
    input_rows += [(200, 0, "user", f"{long_text} {letter}.") for letter in "cab"]
    input_rows += rng.choices(input_rows, k=60)
    assert_repair_matches_reference(
        repair_conversations(documents(spark, input_rows, COLUMNS), piece_turns=2),
        input_rows,
    )


def test_handles_skew_from_long_conversations_and_duplicate_rows(spark):
    turns_df = spark.sql(
        """SELECT if(id < 60000, -1, id DIV 2) AS conv_id, id AS turn, if(id % 2 = 0, 'user', 'assistant') AS role,
                  concat(id, '.') AS text FROM range(120000) WHERE id != 50001
        UNION ALL SELECT -2, NULL, 'user', 'Again?' FROM range(60000)"""
    )
    repair = repair_conversations(turns_df)
    assert rows(repair.report.groupBy("gaps", "cost", "audit").count()) == [
        (0, 0, "KK", 30_000),
        (0, 3 + 4 * 59_999, "K" + "D" * 59_999 + "I", 1),
        (1, 3, "K" * 50_001 + "I" + "K" * 9998, 1),
    ]
    assert rows(repair.turns.filter("conv_id < 0 AND text != concat(turn, '.')")) == [
        (-2, 0, "user", "Again?", "K"),
        (-2, 1, "assistant", "", "I"),
        (-1, 50_001, "assistant", "", "I"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_repair_matches_reference(
        repair_conversations(documents(spark, [], COLUMNS)), []
    )
