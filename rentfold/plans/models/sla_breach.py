"""Predict the probability that a new work order breaches its response SLA.

Uses logistic regression on features available when an order is opened: its priority, the weekday, and the property's
historical breach rate.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rentfold.functions.measures import IS_COMPLIANT, IS_RESOLVED, RESPONSE_LIMIT_HOURS
from rentfold.operators.frames import aggregate
from rentfold.operators.joins import salted_lookup
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.models.evaluation import report_error
from rentfold.plans.portfolio import accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.layout import Layout
from rentfold.sources.store import TableStore

PROPERTY_RISK = "property_risk"

# Smooth each property's breach rate towards the portfolio's, as if it had this many extra average orders.
PRIOR_ORDERS = 5
L2_REG_PARAM = 1e-4

_FEATURES = {
    "property_risk": "property_risk",
    **{
        f"priority_{priority}": f"double(priority = '{priority}')"
        for priority in RESPONSE_LIMIT_HOURS
    },
    **{f"weekday_{day}": f"double(weekday = {day})" for day in range(7)},
}


def label_orders(orders: DataFrame) -> DataFrame:
    """Label accepted orders with `breached`, which is null for open orders."""
    breached = f"if({IS_RESOLVED}, not {IS_COMPLIANT}, null) as breached"
    return orders.selectExpr(
        "work_order_id", "property_id", "priority", "opened_date", breached
    )


def _log_odds_ratio_sql(breaches: str, orders: str, base_rate: float) -> str:
    """Build SQL for the log odds ratio between a property's smoothed breach rate and the portfolio's."""
    rate = f"double({base_rate!r})"
    compliant = f"({orders}) - ({breaches})"
    return f"ln(({breaches}) / {rate} + {PRIOR_ORDERS}) - ln(({compliant}) / (1 - {rate}) + {PRIOR_ORDERS})"


def _fit(order_counts: DataFrame, base_rate: float) -> tuple[float, dict[str, float]]:
    # Leave-one-out encoding of property risk prevents target leakage. Rounding the risk aggregates all orders into
    # a few thousand weighted rows, so the cost of a solver iteration does not grow with the data.
    leave_one_out_risk = _log_odds_ratio_sql(
        "breaches - int(breached)", "resolved - 1", base_rate
    )
    keys = [
        f"round({leave_one_out_risk}, 1) as property_risk",
        "priority",
        "weekday",
        "double(breached) as label",
    ]
    examples = aggregate(order_counts, keys, "double(sum(orders)) as weight")
    features = array_to_vector(expr(f"array({', '.join(_FEATURES.values())})"))
    # Line search keeps this solver stable with large weights, where iteratively reweighted least squares diverges.
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=L2_REG_PARAM
    )
    model = regression.fit(materialize(examples).withColumn("features", features))
    return model.intercept, dict(
        zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    )


def train_breach_model(labelled: DataFrame, cutoff: date, store: TableStore) -> None:
    """Train on resolved orders opened before `cutoff` and save the coefficients and property risks in one commit."""
    training = labelled.where(f"opened_date < date'{cutoff}' and breached is not null")
    keys = ["property_id", "priority", "weekday(opened_date) as weekday", "breached"]
    order_counts = materialize(aggregate(training, keys, "count(*) as orders"))
    agg_exprs = [
        "coalesce(sum(if(breached, orders, 0)), 0) as breaches",
        "coalesce(sum(orders), 0) as resolved",
    ]
    breaches, resolved = aggregate(order_counts, [], *agg_exprs).first()
    smoothed_rate = (breaches + 1) / (resolved + 2)
    property_stats = aggregate(order_counts, ["property_id"], *agg_exprs)

    intercept = math.log(smoothed_rate / (1 - smoothed_rate))
    coefficients = {}
    if 0 < breaches < resolved:
        intercept, coefficients = _fit(
            order_counts.join(property_stats, "property_id"), smoothed_rate
        )
    risks = property_stats.selectExpr(
        "property_id",
        f"{_log_odds_ratio_sql('breaches', 'resolved', smoothed_rate)} as property_risk",
    )
    store.commit(
        store.replace(PROPERTY_RISK, risks),
        intercept=intercept,
        coefficients=coefficients,
        breach_rate=breaches / resolved if resolved else smoothed_rate,
    )


def score_orders(orders: DataFrame, store: TableStore) -> DataFrame:
    """Add `breach_probability` and the training breach rate as `baseline`. Unseen properties get average risk."""
    terms = [
        f"double({weight!r}) * {_FEATURES[name]}"
        for name, weight in store.notes["coefficients"].items()
    ]
    log_odds = " + ".join([f"double({store.notes['intercept']!r})", *terms])
    with_risk = salted_lookup(
        orders, store.read(PROPERTY_RISK), ["property_id"], "left"
    ).fillna(0, ["property_risk"])
    return with_risk.selectExpr("*", "weekday(opened_date) as weekday").selectExpr(
        *orders.columns,
        f"1 / (1 + exp(-({log_odds}))) as breach_probability",
        f"double({store.notes['breach_rate']!r}) as baseline",
    )


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the SLA breach probability of each order opened in or after the period's last month.

    The model is trained on earlier orders and saved for `score_orders`, along with its holdout error.
    """
    portfolio = accepted_portfolio(spark, data_dir, period)
    labelled = materialize(label_orders(portfolio.work_orders))
    cutoff = portfolio.period.last_month
    store = TableStore(
        spark, Layout.for_job(spark, "models", out_dir).model("sla_breach")
    )
    train_breach_model(labelled, cutoff, store)
    scored = score_orders(labelled.where(f"opened_date >= date'{cutoff}'"), store)
    report_error(
        scored, "mean_squared_error", "int(breached)", "breach_probability", store.root
    )
    return scored.select("work_order_id", "breached", "breach_probability")
