"""Test conversation repair against a row-by-row reference search. All turns are synthetic."""

from itertools import product
from random import Random

import pytest

from fieldgauge.llm.conversations import repair_conversations, build_repair_report
from fieldgauge.llm.min_plus import END, MinPlusSolver
from tests.builders import frame
from tests.comparing import (
    assert_rows_equal,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.repairs import find_min_cost_repair, reference_repair_reports

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_repair(symbols):
    faults = [
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    return find_min_cost_repair([(symbol.lower(), "") for symbol in symbols], faults)[
        :2
    ]


def random_turns(random, conv_id, n_rows):
    roles = ["user", "assistant", "system", "tool", "User", "agent", "", None]
    for role in random.choices(roles, [9, 9, 2, 1, 1, 1, 1, 1], k=n_rows):
        turn = random.choice([None, *[random.randint(-2, 2 * n_rows)] * 9])
        text = random.choice(
            [
                random.choice(EDGE_CASE_TEXTS),
                "Again.",
                *[f"{random.random()}{end}" for end in ".!? \n"],
            ]
        )
        yield from [
            (conv_id, turn, role, text and text + random.choice(["", " \x0b"]))
        ] * random.choice([1, 1, 1, 2])


def test_finds_min_cost_repair_for_all_short_sequences():
    solver = MinPlusSolver()
    for symbols in (
        "".join(chars) for n in range(5) for chars in product("suaoUAx", repeat=n)
    ):
        assert solver.solve(symbols + END)[:2] == reference_repair(symbols), symbols


def test_repair_of_repeated_symbols_matches_stepwise_reference():
    random, solver = Random(1), MinPlusSolver()
    for _ in range(60):
        symbols = "".join(
            random.choice("suaoSUAOx") * random.choice([1, 2, 3, 7, 12, 21])
            for _ in range(4)
        )
        assert solver.solve(symbols + END)[:2] == reference_repair(symbols), symbols


def test_run_of_one_million_symbols_uses_twenty_matrix_powers():
    solver = MinPlusSolver()
    assert solver.solve("u" * 1_000_000 + END)[:2] == (1_000_000, "KR" * 500_000)
    assert solver.power.cache_info().currsize == 20 + 1


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *zip((1, 2, 3, 6), ["user"] * 4, ("Hi.", "Hi.", "Well", "Bye!")),
    ]
    repaired = repair_conversations(
        frame(spark, TURN_SCHEMA, [(7, *row) for row in turns])
    )
    [row] = collect_dicts(repaired)
    repaired_turns = [tuple(turn.values()) for turn in row.pop("repaired")]
    assert repaired_turns == [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("assistant", "Bye!"),
    ]
    # KKDIKR also costs 8, but ties are broken by ASCII order.
    counts = {
        "gaps": 2,
        "blank": 0,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 3,
        "cost": 8,
    }
    assert row == {
        "conv_id": 7,
        "segment": 0,
        "whole": True,
        "audit": "KKDDR",
        **counts,
    }
    assert get_physical_plan(build_repair_report(repaired)).count(") Exchange") == 1


@pytest.mark.parametrize("segment_bytes", [10**7, 4000])
def test_reports_are_independent_of_segment_size(spark, segment_bytes):
    random = Random(2)
    sizes = {
        None: 5,
        1000: 150,
        1001: 60,
        **{conv_id: random.randint(1, 9) for conv_id in range(80)},
    }
    rows = [
        row
        for conv_id, n_rows in sizes.items()
        for row in random_turns(random, conv_id, n_rows)
    ]
    rows += [(2000, 1, "user", "Same.")] * 200 + [(2001, None, None, None)] * 100
    turns = with_conflicting_columns(frame(spark, TURN_SCHEMA, rows).repartition(3))
    assert_rows_equal(
        build_repair_report(repair_conversations(turns, segment_bytes)),
        reference_repair_reports(rows),
    )


def test_skewed_conversation_is_split_even_when_all_rows_are_identical(spark):
    turns = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) conv_id", "1 turn", "'user' role", "'Hi.' text"
    )
    segments = collect_tuples(
        repair_conversations(turns, 100_000).filter("conv_id = 0"), "duplicate"
    )
    assert sum(n for (n,) in segments) == 9999 and max(segments) < (2000,)


def test_handles_very_long_text_and_empty_input(spark):
    rows = [(1, 0, "user", "long " * 2_000_000), (1, 1, "assistant", "Yes.")]
    assert_rows_equal(
        build_repair_report(repair_conversations(frame(spark, TURN_SCHEMA, rows))),
        reference_repair_reports(rows),
    )
    assert (
        collect_tuples(
            build_repair_report(repair_conversations(frame(spark, TURN_SCHEMA, [])))
        )
        == []
    )
