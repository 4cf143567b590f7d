import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from modelvane.functions.exact_tests import fisher_pvalue
from modelvane.functions.statistics import (
    chi_squared_pvalue,
    logit,
    sigmoid,
    threshold_class,
)
from modelvane.functions.values import (
    clamp,
    format_id,
    null,
    number_literal,
    round_half_up,
    text_literal,
)
from modelvane.functions.windows import (
    DAY,
    HOUR,
    MONTH,
    WEEK,
    parse_timestamp,
    time_window,
)
from tests.support.tables import collect_rows


def evaluate(spark, *expressions):
    aliased = (expression.alias(str(i)) for i, expression in enumerate(expressions))
    return list(collect_rows(spark.range(1).select(*aliased))[0].values())


@pytest.mark.parametrize(
    ("time", "granularity", "start", "end"),
    [
        ("2025-03-09", DAY, "2025-03-09", "2025-03-10"),
        ("2025-03-09T23:59:59.999999", DAY, "2025-03-09", "2025-03-10"),
        ("2025-03-09T05:30", HOUR, "2025-03-09T05:00", "2025-03-09T06:00"),
        ("2025-03-09T23:00", WEEK, "2025-03-03", "2025-03-10"),
        ("1969-12-31T23:59:59.5", WEEK, "1969-12-29", "1970-01-05"),
        ("2024-02-29T23:00", MONTH, "2024-02-01", "2024-03-01"),
        ("2025-01-01T01:00+02:00", MONTH, "2024-12-01", "2025-01-01"),
    ],
)
def test_windows_are_half_open_and_in_utc(spark, time, granularity, start, end):
    window = time_window(F.lit(parse_timestamp(time)), granularity)
    assert evaluate(spark, window["start"], window["end"]) == [
        *map(datetime.fromisoformat, (start, end))
    ]


def test_format_id_pads_without_truncating(spark):
    ids = evaluate(
        spark,
        *(
            format_id(F.lit(number), "P-", 7)
            for number in (0, 12_345_678, -42, -(2**63))
        ),
    )
    assert ids == ["P-0000000", "P-12345678", "P--0000042", "P--9223372036854775808"]


def test_clamp_returns_null_for_null_and_nan(spark):
    values = [null(), *map(F.lit, (math.nan, math.inf, -math.inf, 3.0))]
    assert evaluate(spark, *(clamp(value, 1, 7) for value in values)) == [
        None,
        None,
        7,
        1,
        3,
    ]


def test_score_functions_handle_extreme_values(spark):
    assert evaluate(
        spark,
        sigmoid(F.lit(-1e308)),
        sigmoid(F.lit(1e308)),
        threshold_class(F.lit(0.5)),
    ) == [0, 1, 1]
    logits = evaluate(spark, *(logit(F.lit(value)) for value in (1.0, 1.1, math.nan)))
    assert logits == [pytest.approx(math.log(9999)), None, None]


def test_chi_squared_pvalue_matches_closed_forms(spark):
    cases = [
        (1.978022, 1),
        (45.0, 1),
        (3.0, 2),
        (50.0, 2),
        (80.0, 2),
        (0.0, 0),
        (0.0, 3),
        (2e6, 2_000_000),
    ]
    pvalues = evaluate(
        spark,
        *(chi_squared_pvalue(F.lit(statistic), F.lit(dof)) for statistic, dof in cases),
    )
    closed_forms = [
        math.erfc(math.sqrt(0.989011)),
        math.erfc(math.sqrt(22.5)),
        math.exp(-1.5),
        math.exp(-25),
        0,
        1,
        1,
    ]
    assert pvalues[:-1] == pytest.approx(closed_forms, rel=1e-10, abs=0)
    assert pvalues[-1] == pytest.approx(0.5, abs=0.001)


def test_round_half_up_rounds_ties_up_and_returns_nearest_double(spark):
    cases = [
        (F.lit(0.125), 2),
        (F.lit(88.349), 1),
        (F.lit(-0.04), 1),
        (F.lit(0.49996), 4),
        (null(), 1),
    ]
    assert (
        repr(evaluate(spark, *(round_half_up(*case) for case in cases)))
        == "[0.13, 88.3, 0.0, 0.5, None]"
    )


def test_number_literals_are_exact(spark):
    numbers = [0.1, -2.5e-300, 1.7976931348623157e308, -math.inf, 3]
    assert evaluate(
        spark, *(F.expr(f"0D -{number_literal(number)}") for number in numbers)
    ) == [-n for n in numbers]


def test_text_literals_escape_quotes_and_backslashes(spark):
    text = "it's a \\ \"${path}\"\\'"
    assert evaluate(spark, F.expr(text_literal(text))) == [text]


def test_fisher_pvalue_matches_brute_force(spark):
    def brute_force(successes_a, n_a, successes_b, n_b):
        counts = [
            math.comb(n_a, k) * math.comb(n_b, successes_a + successes_b - k)
            for k in range(successes_a + successes_b + 1)
        ]
        return sum(count for count in counts if count <= counts[successes_a]) / sum(
            counts
        )

    tables = [
        (0, 0, 3, 5),
        (1, 1, 0, 1),
        (3, 3, 0, 3),
        (1, 10, 11, 14),
        (50, 100, 65, 100),
        (900, 2_000, 1_000, 2_000),
    ]
    df = spark.createDataFrame(
        [*tables, (5 * 10**9, 10**10, 5 * 10**9 + 138_590, 10**10)], list("abcd")
    )
    pvalues = [
        row[0] for row in df.select(fisher_pvalue(*map(F.col, "abcd"))).collect()
    ]
    assert pvalues == pytest.approx(
        [*(brute_force(*table) for table in tables), 0.05], rel=1e-3
    )
