"""The ten eligibility flags on hand-made feature rows."""

import pytest

from lantern.plans.funnel import FEATURE_COLUMNS, PRIMARY_FLAGS, SECONDARY_FLAGS, apply_eligibility_rules

# (flags set, bmi band, age band) -> (adult_eligible, work_eligible, final_eligible)
CASES = [
    ({"dx"}, "BMI 40+", "36-45", (1, 1, 1)),
    ({"dx", "rx_class"}, "BMI 40+", "36-45", (1, 0, 1)),
    ({"dx"}, "BMI 40+", "13-17", (0, 0, 1)),
    ({"dx"}, "BMI 40+", "-", (1, 1, 1)),
    ({"dx"}, "BMI 27-29.9", "36-45", (0, 0, 0)),
    ({"dx", "comorbid"}, "BMI 27-29.9", "36-45", (1, 1, 1)),
    ({"dx", "overweight", "comorbid"}, "-", "36-45", (1, 1, 1)),
    ({"dx", "severe", "pediatric"}, "-", "36-45", (1, 1, 0)),
    ({"additional", "comorbid"}, "-", "36-45", (1, 1, 1)),
    ({"dx", "additional", "comorbid", "pediatric"}, "-", "36-45", (0, 0, 0)),
]


def _row(flags, bmi, age):
    out = []
    for c in FEATURE_COLUMNS:
        if c in PRIMARY_FLAGS or c in SECONDARY_FLAGS:
            out.append(1 if c in flags else 0)
        elif c == "bmi_band":
            out.append(bmi)
        elif c == "age_band":
            out.append(age)
        else:
            out.append("x")
    return tuple(out)


def _ddl():
    return ", ".join(
        f"{c} int" if (c in PRIMARY_FLAGS or c in SECONDARY_FLAGS) else f"{c} string" for c in FEATURE_COLUMNS
    )


@pytest.mark.parametrize("flags,bmi,age,expected", CASES)
def test_rules(spark, flags, bmi, age, expected):
    df = spark.createDataFrame([_row(flags, bmi, age)], _ddl())
    r = apply_eligibility_rules(df).first()
    assert (r["adult_eligible"], r["work_eligible"], r["final_eligible"]) == expected
    assert r["work_eligible"] <= r["adult_eligible"]
