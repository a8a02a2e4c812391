"""Column expressions over the loan tape: status classes, targets and features."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw loan-tape statuses and the clean class each maps to; anything else is 'Other'.
STATUS_CLASSES = {
    "Fully Paid": "Paid",
    "Current": "Current",
    "In Grace Period": "Current",
    "Issued": "Current",
    "Charged Off": "Default",
    "Default": "Default",
    "Late (16-30 days)": "Late",
    "Late (31-120 days)": "Late",
}
HIGH_RISK_GRADES = ["E", "F", "G"]
TAPE_DATE_COLUMNS = ["issue_d", "earliest_cr_line", "last_pymnt_d", "next_pymnt_d"]
REQUIRED_TAPE_COLUMNS = ["loan_amnt", "funded_amnt", "int_rate", "grade", "loan_status"]


def clean_status(status: str | Column = "loan_status") -> Column:
    """Five clean classes by exact match; anything else (null included) is 'Other'."""
    s = F.col(status) if isinstance(status, str) else status
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in STATUS_CLASSES.items()))
    return F.coalesce(F.try_element_at(mapping, s), F.lit("Other"))


def tape_date(text: str | Column) -> Column:
    """A tape date from 'yyyy-MM-dd' or 'Mon-yyyy' (first of month); anything else is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "MMM-yyyy"))


def safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def observed_targets() -> dict[str, Column]:
    """Default flag, observed loss and loss rate, exposure and its ratio."""
    default = F.when(clean_status() == "Default", 1).otherwise(0)
    funded = F.col("funded_amnt")
    loss = funded - F.col("total_rec_prncp") - F.col("recoveries")
    rate = safe_div(loss, funded)
    clipped = F.when(rate.isNotNull(), F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)))
    return {
        "default_flag": default,
        "loss_amount": loss,
        "loss_rate": F.when(default == 1, clipped),
        "ead_amount": F.col("out_prncp"),
        "ead_ratio": safe_div(F.col("out_prncp"), funded),
    }


def tape_features(as_of: str = "2025-01-01") -> dict[str, Column]:
    """Affordability, credit-history, FICO, grade and payment features."""
    c = F.col
    history_days = F.datediff(F.lit(as_of).cast("date"), tape_date("earliest_cr_line"))
    return {
        "dti_installment": safe_div(12 * c("installment"), c("annual_inc")),
        "credit_utilization_amount": c("revol_bal"),
        "credit_history_length": history_days / 365.25,
        "loan_to_income": safe_div(c("loan_amnt"), c("annual_inc")),
        "fico_avg": (c("fico_range_low") + c("fico_range_high")) / 2,
        "high_risk_grade": F.coalesce(c("grade").isin(HIGH_RISK_GRADES), F.lit(False)),
        "payment_ratio": safe_div(c("total_pymnt"), c("funded_amnt")),
    }
