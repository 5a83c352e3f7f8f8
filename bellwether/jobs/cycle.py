"""Single entry point for the end-to-end daily pipeline."""

from pyspark.sql import DataFrame

from bellwether.jobs.ingest import ingest, get_run_days
from bellwether.jobs.load import LoadTotals, load_days
from bellwether.jobs.upkeep import tidy_up
from bellwether.plans.build import Layers, build_models
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.sources.landing import LandingFolder


def run_cycle(
    responses: DataFrame,
    catalog: DataFrame,
    landing: LandingFolder,
    layers: Layers,
    rules: Rules = DEFAULT_RULES,
) -> LoadTotals:
    """Ingest the responses, load the landed files for their run dates, and rebuild all models.

    Every step is safe to retry, so a failed cycle can simply be rerun.
    """
    ingest(responses, catalog, landing)
    totals = load_days(layers.warehouse, landing, get_run_days(responses))
    tidy_up(layers.warehouse)
    build_models(layers, rules=rules)
    return totals
