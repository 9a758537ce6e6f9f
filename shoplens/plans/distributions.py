"""Distribution analyses of gender, income and login behaviour."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import LOGIN_MEASURES, VALUE_MEASURES
from shoplens.execution import new_scratch_path
from shoplens.functions.columns import as_double
from shoplens.jobs.distribution_report import report_distributions
from shoplens.operators import density, distributions, sampling
from shoplens.operators.distributions import ACTIVITY_BANDS, CHART_BINS, SESSION_BANDS
from shoplens.operators.histories import extract_login_features, extract_value_measures
from shoplens.operators.quantiles import ValueCounts
from shoplens.plans import inputs
from shoplens.sources.tables import table_path


def _load_login_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_login_features(inputs.load_users_for_parsing(spark, data_dir))


def _chart_value_counts(spark: SparkSession, data_dir: str) -> ValueCounts:
    return ValueCounts(_load_login_features(spark, data_dir), list(CHART_BINS))


def distribution_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data for every chart and return the summary."""
    output_dir = output_dir or new_scratch_path(spark, "distribution-report")
    return report_distributions(
        spark, table_path(data_dir, "user_records"), output_dir
    ).table


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each gender, country and account status."""
    users = inputs.users(spark, data_dir)
    return distributions.value_shares(users, ["gender", "country", "is_active"])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, minimum and maximum of income and both login measures."""
    return distributions.numeric_summary(_chart_value_counts(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of income and both login measures."""
    return distributions.histogram(_chart_value_counts(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on each histogram."""
    return density.density_curve(_chart_value_counts(spark, data_dir))


def approx_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves to chart precision, for high-cardinality measures."""
    return density.approx_density_curve(_load_login_features(spark, data_dir)).drop(
        "scaled_count"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for both login measures."""
    return distributions.box_stats(
        ValueCounts(_load_login_features(spark, data_dir), LOGIN_MEASURES)
    )


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the low, medium and high login count bands."""
    shares = distributions.band_shares(
        _load_login_features(spark, data_dir), {"activity": ACTIVITY_BANDS}
    )
    return shares.drop("preset")


def session_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the short, medium and long session bands, for both threshold presets."""
    return distributions.band_shares(
        _load_login_features(spark, data_dir), SESSION_BANDS
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample with the chart measures, parsing only the sampled rows."""
    sample = extract_login_features(sampling.sample_rows(inputs.users(spark, data_dir)))
    return sample.select(
        "row_order", "id", *(as_double(name).alias(name) for name in CHART_BINS)
    )


def sampled_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``numeric_summary`` from ``sample_rows``."""
    counts = ValueCounts(sample_rows(spark, data_dir), list(CHART_BINS))
    summary = distributions.numeric_summary(counts)
    summary = distributions.fill_missing_measures(summary, counts.measures)
    return summary.fillna(0, ["count"]).withColumnRenamed("count", "n_sampled")


def income_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the income of cleaned users by country and gender, with subtotals."""
    cleaning_result = inputs.build_cleaning(spark, data_dir, "country", "gender")
    cleaned_df = cleaning_result.in_full_layout(cleaning_result.cleaned)
    return distributions.summary_by_groups(cleaned_df, "income", ["country", "gender"])


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of the value measures between the export and the feed."""
    return distributions.compute_drift(
        extract_value_measures(inputs.load_users_for_parsing(spark, data_dir)),
        extract_value_measures(inputs.load_deduplicated_feed(spark, data_dir)),
        VALUE_MEASURES,
    )
