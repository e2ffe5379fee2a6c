"""Dashboard queries over the stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storypulse.jobs.dashboard import publish_dashboard
from storypulse.operators import dashboard
from storypulse.operators.dashboard import PageOrder, explorer_page, matching_posts
from storypulse.operators.engagement import yearly_medians
from storypulse.operators.reshape import union_all
from storypulse.sources.scratch import new_scratch_path
from storypulse.sources.tables import Tables


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["post_predictions"]


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table for each dashboard panel and return their summary metrics."""
    predictions_path = Tables(spark, data_dir).location("post_predictions")
    return publish_dashboard(
        spark, predictions_path, new_scratch_path(spark, "dashboard")
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, median engagement, viral post count and date range."""
    return dashboard.kpis(_load_predictions(spark, data_dir))


def accuracy_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of posts predicted correctly in each true tier."""
    return dashboard.tier_accuracy(_load_predictions(spark, data_dir))


def yearly_median_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median engagement per year."""
    return yearly_medians(_load_predictions(spark, data_dir))


def probability_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of each tier's predicted probability, showing classifier confidence."""
    return dashboard.probability_bins(_load_predictions(spark, data_dir))


def tier_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tier probabilities as percentages, in long format for a bar chart."""
    return dashboard.tier_percentages(_load_predictions(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual log engagement for each post."""
    return dashboard.fit_points(_load_predictions(spark, data_dir))


def misclassification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most common misclassifications, as pairs of true and predicted tier."""
    return dashboard.error_paths(_load_predictions(spark, data_dir))


def post_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's default page: the top 200 posts by engagement, with their predictions."""
    return explorer_page(matching_posts(_load_predictions(spark, data_dir)))


def post_explorer_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two filtered pages: misclassified High/Viral posts and correctly classified Low/Mid posts."""
    predictions = _load_predictions(spark, data_dir)
    misclassified_high = matching_posts(
        predictions, tiers=("High", "Viral"), years=(2017, 2022), correct=False
    )
    correct_low = matching_posts(
        predictions, tiers=("Low", "Mid"), years=(2015, 2020), correct=True
    )
    pages = {
        "missed_hits": explorer_page(misclassified_high, PageOrder.HIGHEST_ESTIMATE),
        "expected_flops": explorer_page(correct_low, PageOrder.FEWEST_NOTES),
    }
    return union_all(
        [page.select(lit(name).alias("page"), "*") for name, page in pages.items()]
    )
