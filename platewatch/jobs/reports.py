"""Generate inspector reports from saved models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from platewatch import rules, schemas
from platewatch.functions.numbers import zero_if_null
from platewatch.jobs.training import DECISION_MODEL, RISK_MODEL
from platewatch.models.decision import DecisionModel, matrix_vector
from platewatch.models.risk import RiskModel, risk_vector
from platewatch.operators.decisions import (
    BUSINESS_DETAILS,
    rank_places,
    rank_recommendations,
)
from platewatch.operators.events import get_events_for_places
from platewatch.operators.matrix import open_rows
from platewatch.operators.place_history import build_risk_inputs
from platewatch.operators.profiles import (
    get_profiles_with_venue_flags,
    sample_open_places,
)
from platewatch.operators.sampling import sample_rows
from platewatch.operators.skew import semi_join_keys
from platewatch.session import materialize
from platewatch.sources.csv_files import write_csv, write_single_csv_file
from platewatch.sources.files import sanitize_name
from platewatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report's rows and the path of its CSV."""

    rows: DataFrame
    path: str


def _write_ranked_csv(
    ranked_df: DataFrame, warehouse: Warehouse, file_name: str, in_parts: bool = False
) -> str:
    """Write rows already sorted by rank to CSV, omitting the `rank` column."""
    with warehouse.output(
        f"reports/{file_name.removesuffix('.csv')}"
    ).publishing() as folder:
        if in_parts:
            write_csv(ranked_df.drop("rank"), f"{folder}/{file_name}")
        else:
            write_single_csv_file(ranked_df, folder, file_name, "rank")
    return f"{folder}/{file_name}"


def build_decision_report(
    training_df: DataFrame,
    profiles: DataFrame,
    warehouse: Warehouse,
    inspector_id: str,
    sample_size: int | None = None,
    seed: int = rules.SEED,
    threshold: float | None = rules.REPORT_THRESHOLD,
    in_parts: bool = False,
) -> Report:
    """Recommend an outcome for a seeded sample of inspections (all if `sample_size` is None), most severe first.

    If `threshold` is None, the threshold tuned during training is used. By default a single task writes one file.
    For large reports, set `in_parts` to write a folder of the same name whose part files sort in rank order.
    """
    model = DecisionModel.load(warehouse.output(DECISION_MODEL))
    inspections = open_rows(training_df)
    if sample_size is not None:
        inspections = materialize(
            sample_rows(inspections, ["inspection_id"], sample_size, seed)
        )
        profiles = semi_join_keys(profiles, inspections, "place_id")
    imputed_cols = model.encoder.candidates()
    detail_cols = {
        "rating": imputed_cols["rating"],
        "price_level": imputed_cols["price_level"],
        "violation_codes": concat_ws(
            ", ", col("violation_codes").cast("array<string>")
        ),
        "critical_viol": col("has_critical_violation").eqNullSafe(True),
        "num_violations": zero_if_null("num_violations"),
    }
    features_df = inspections.withColumn(
        "features", matrix_vector(model.encoder)
    ).withColumns(detail_cols)
    output_cols = (*detail_cols, "score", "second_score", "decision")
    scored_df = model.score(features_df, threshold).select(
        "inspection_id", "place_id", *output_cols
    )
    report_df = (
        rank_recommendations(scored_df, profiles)
        .select("rank", "inspection_id", *BUSINESS_DETAILS, *output_cols)
        .withColumnRenamed("decision", "model_prediction")
    )
    file_name = (
        f"risk_report_I{sanitize_name(inspector_id)}_{date.today():%m-%d-%Y}_{seed}.csv"
    )
    return Report(
        report_df,
        _write_ranked_csv(
            report_df.drop("score", "second_score"), warehouse, file_name, in_parts
        ),
    )


def build_risk_report(
    events: DataFrame,
    profiles: DataFrame,
    warehouse: Warehouse,
    inspector_id: str,
    month_tag: str,
    sample_size: int = 30,
    top_n: int = 50,
    seed: int = rules.SEED,
) -> Report:
    """Rank a seeded sample of open places by their highest historical risk score, and keep the `top_n`.

    The sampled places, their events, the model input and the report are saved as scoring-run tables.
    """
    model = RiskModel.load(warehouse.output(RISK_MODEL))
    inspector = sanitize_name(inspector_id)
    tag = sanitize_name(month_tag)

    def save_run_table(suffix: str, df: DataFrame) -> DataFrame:
        return warehouse.table(f"{inspector}_ScoringRun_{tag}_{suffix}").replace(df)

    places = materialize(sample_open_places(profiles, sample_size, seed))
    sampled_profiles = semi_join_keys(profiles, places, "place_id")
    save_run_table("Restaurants", get_profiles_with_venue_flags(sampled_profiles))
    history = save_run_table("InspectionEvents", get_events_for_places(events, places))
    inputs = save_run_table("ModelInput", build_risk_inputs(history, sampled_profiles))

    scored_df = model.score(
        inputs.withColumn("features", risk_vector())
    ).withColumnRenamed("probability", "score")
    ranked_df = materialize(rank_places(places, scored_df, top_n))
    output_cols = ("rank", *schemas.RISK_REPORT_COLUMNS)
    path = _write_ranked_csv(
        ranked_df.select(*output_cols), warehouse, f"{inspector}_{tag}_risk_report.csv"
    )
    return Report(
        save_run_table(
            "RiskReport", ranked_df.select(*output_cols, "scored_inspections")
        ),
        path,
    )
