"""Plans for item sales, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import baskets, item_sales
from tillstream.operators.pricing import get_latest_prices
from tillstream.sources.dataset import Dataset
from tillstream.sources.menu_csv import parse_menu_lines


def item_preferences(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the best-selling items per country."""
    data = Dataset(spark, data_dir)
    return item_sales.get_top_items_by_country(data.orders, data.items, top_n)


def item_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis of each store's items by revenue share, to guide menu pruning."""
    data = Dataset(spark, data_dir)
    return item_sales.classify_items_by_revenue(data.items, data.orders, data.stores)


def regional_item_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's lift per sales region relative to the whole chain."""
    data = Dataset(spark, data_dir)
    return item_sales.compute_regional_lift(data.items, data.orders, data.stores)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history, with validity periods, from the prices charged."""
    data = Dataset(spark, data_dir)
    return item_sales.build_price_history(data.items, data.orders)


def item_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's sales share from its past price changes."""
    data = Dataset(spark, data_dir)
    return item_sales.estimate_price_elasticity(data.items, data.orders)


def menu_reprice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each store's historical sales under the current and upcoming price lists."""
    data = Dataset(spark, data_dir)
    price_changes = get_latest_prices(parse_menu_lines(data.menu_file))
    return item_sales.compute_reprice_impact(
        data.items, data.orders, data.menu, price_changes
    )


def basket_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of line items per order in each country, with order value by basket size."""
    data = Dataset(spark, data_dir)
    return baskets.compute_basket_size_distribution(data.orders, data.items)


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinity of item pairs bought together, for designing meal deals."""
    return baskets.compute_pair_affinity(Dataset(spark, data_dir).items)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets of any size that have at least 0.5% support and appear in at least five baskets."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).items)


def menu_reach_selection(
    spark: SparkSession, data_dir: str, picks: int = 10
) -> DataFrame:
    """Greedily select a short menu to maximize the number of past orders containing at least one of its items."""
    data = Dataset(spark, data_dir)
    return baskets.select_max_coverage_items(data.items, data.menu, picks)
