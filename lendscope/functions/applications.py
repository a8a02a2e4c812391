"""Column expressions that enrich loan applications with risk fields.

All functions return ``Column`` objects built from native Spark expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan grades from best to worst.
GRADES = ["A", "B", "C", "D", "E", "F", "G"]
# Proxy loss given default per grade, A to G; any other grade gets 0.4.
GRADE_LGD = {"A": 0.1, "B": 0.2, "C": 0.3, "D": 0.4, "E": 0.5, "F": 0.6, "G": 0.7}
DEFAULT_LGD = 0.4
# Interest rate at which the rate part of the rule score reaches its cap of 40 points.
RATE_AT_CAP = 23.22

AGE_GROUPS = ["18-25", "26-35", "36-50", "51-65", "65+"]
RISK_SEGMENTS = ["Bajo Riesgo", "Riesgo Medio", "Alto Riesgo", "Riesgo Extremo"]
UNKNOWN_BUCKET = "Desconocido"


def _map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def c(name_or_col: str | Column) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def default_flag(status: str | Column = "loan_status") -> Column:
    """1 when the raw application status is exactly 'Default', else 0."""
    return F.when(c(status) == "Default", 1).otherwise(0)


def grade_index(grade: str | Column = "loan_grade") -> Column:
    """0 for grade A up to 6 for G; null for anything else."""
    return F.try_element_at(_map({g: i for i, g in enumerate(GRADES)}), c(grade))


def lgd_estimate(grade: str | Column = "loan_grade") -> Column:
    return F.coalesce(F.try_element_at(_map(GRADE_LGD), c(grade)), F.lit(DEFAULT_LGD))


def risk_score(prior_default: str | Column = "cb_person_default_on_file",
               grade: str | Column = "loan_grade", rate: str | Column = "loan_int_rate") -> Column:
    """Rule score: 30 for a prior default, 10 per grade step above G, up to 40 for the rate.

    A missing or unknown part contributes 0.  Grade A scores highest by design,
    so the score reaches 140 (A, prior default, rate at the cap).
    """
    prior = F.when(c(prior_default) == "Y", F.lit(30.0)).otherwise(F.lit(0.0))
    grade_part = F.coalesce((F.lit(7) - grade_index(grade)) * F.lit(10.0), F.lit(0.0))
    # least() skips nulls, so a missing rate is tested first to make it contribute 0.
    rate_part = F.when(c(rate).isNotNull(), F.least(F.lit(40.0) * c(rate) / F.lit(RATE_AT_CAP), F.lit(40.0))) \
        .otherwise(F.lit(0.0))
    return prior + grade_part + rate_part


def age_group(age: str | Column = "person_age") -> Column:
    a = c(age)
    return (F.when(a.isNull(), None).when(a <= 25, "18-25").when(a <= 35, "26-35")
            .when(a <= 50, "36-50").when(a <= 65, "51-65").otherwise("65+"))


def income_bracket(income: str | Column = "person_income") -> Column:
    i = c(income)
    return F.when(i.isNull(), None).when(i <= 50_000, "Low").when(i <= 100_000, "Medium").otherwise("High")


def risk_bucket(score: str | Column = "risk_score") -> Column:
    s = c(score)
    return (F.when(s.isNull(), UNKNOWN_BUCKET).when(s < 40, "Low").when(s < 70, "Medium").otherwise("High"))


def dti_bucket(dti: str | Column = "loan_percent_income") -> Column:
    d = c(dti)
    return (F.when(d.isNull(), UNKNOWN_BUCKET).when(d <= 0.2, "<=0.2").when(d <= 0.4, "0.2-0.4")
            .when(d <= 0.6, "0.4-0.6").otherwise(">0.6"))


def emp_length_bucket(years: str | Column = "person_emp_length") -> Column:
    y = c(years)
    return (F.when(y.isNull(), UNKNOWN_BUCKET).when(y <= 1, "0-1").when(y <= 5, "2-5")
            .when(y <= 10, "6-10").otherwise(">10"))


def grade_numeric(grade: str | Column = "loan_grade") -> Column:
    """7 for grade A down to 1 for G; null otherwise."""
    return (F.lit(7) - grade_index(grade)).cast("int")


def risk_segment(score: str | Column = "risk_score") -> Column:
    s = c(score)
    return (F.when(s.isNull(), None).when(s <= 50, "Bajo Riesgo").when(s <= 75, "Riesgo Medio")
            .when(s <= 100, "Alto Riesgo").otherwise("Riesgo Extremo"))


def risk_segment_severity(segment: str | Column = "risk_segment") -> Column:
    return F.try_element_at(_map({s: i + 1 for i, s in enumerate(RISK_SEGMENTS)}), c(segment))


def tenure_band(years: str | Column = "person_emp_length") -> Column:
    y = c(years)
    return (F.when(y.isNull(), None).when(y <= 2, "Nuevo").when(y <= 10, "Junior")
            .when(y <= 20, "Senior").otherwise("Experto"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when either is null or den is 0."""
    n, d = c(num).cast("double"), c(den).cast("double")
    return F.when(d != 0, n / d)


def loan_to_income(amount: str | Column = "loan_amnt", income: str | Column = "person_income") -> Column:
    return safe_ratio(amount, income)


def monthly_rate(rate: str | Column = "loan_int_rate") -> Column:
    return c(rate) / F.lit(1200.0)


def annuity_installment(term_months: int, amount: str | Column = "loan_amnt",
                        rate: str | Column = "loan_int_rate") -> Column:
    """Level monthly payment P*r / (1 - (1 + r)^-n), or P/n at a zero rate."""
    r = monthly_rate(rate)
    p = c(amount).cast("double")
    n = F.lit(float(term_months))
    return F.when(r == 0, p / n).otherwise(p * r / (F.lit(1.0) - F.pow(F.lit(1.0) + r, -n)))


def interest_only_payment(amount: str | Column = "loan_amnt", rate: str | Column = "loan_int_rate") -> Column:
    return c(amount).cast("double") * c(rate) / F.lit(1200.0)


def implied_term(amount: str | Column = "loan_amnt", rate: str | Column = "loan_int_rate",
                 payment: str | Column = "monthly_payment") -> Column:
    """Months to repay P at monthly rate r with a level payment, clamped to [6, 120].

    Null unless r, P, the payment and 1 - P*r/payment are all positive.
    """
    r = monthly_rate(rate)
    p = c(amount).cast("double")
    pay = c(payment)
    arg = F.lit(1.0) - p * r / pay
    ok = (r > 0) & (p > 0) & (pay > 0)
    arg = F.when(ok, arg)
    months = F.ceil(-F.log(arg) / F.log(F.lit(1.0) + r))
    return F.when(ok & (arg > 0), F.least(F.greatest(months, F.lit(6)), F.lit(120))).cast("int")


def final_status(status: str | Column = "loan_status") -> Column:
    """'Default' for a defaulted loan, 'Closed' when the status mentions paid or closed, else 'Active'."""
    low = F.lower(c(status))
    closed = F.coalesce(low.contains("paid") | low.contains("closed"), F.lit(False))
    return F.when(default_flag(status) == 1, "Default").when(closed, "Closed").otherwise("Active")


def enrichment_columns() -> dict[str, Column]:
    """The seven risk fields added to every cleaned application batch."""
    return {
        "default_flag": default_flag(),
        "lgd_estimate": lgd_estimate(),
        "ead_amount": F.col("loan_amnt"),
        "risk_score": risk_score(),
        "age_group": age_group(),
        "income_bracket": income_bracket(),
    }


ENRICHMENT_NAMES = ["default_flag", "lgd_estimate", "ead_amount", "risk_score", "age_group", "income_bracket"]
