"""Entry points that run each report with its default parameters on the tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    baskets,
    costing,
    customers,
    estimates,
    money,
    products,
    sales,
    stock,
)
from tillhouse.sources.store import Store


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by month, category and pet type, including all subtotals."""
    return sales.sales_cube(Store.open(spark, location))


def sales_by_age_and_gender(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate billed sales by customer gender, age band and pet type."""
    return sales.sales_by_age_and_gender(Store.open(spark, location))


def open_order_aging(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, quantity and list value of undelivered orders by status and age band."""
    return sales.open_order_aging(Store.open(spark, location))


def top_products_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten products by invoiced revenue in each category."""
    return products.top_products_by_category(Store.open(spark, location))


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify products as A, B or C by cumulative invoiced revenue."""
    return products.abc_classes(Store.open(spark, location))


def invoice_price_deviations(spark: SparkSession, location: str) -> DataFrame:
    """Summarize billing deviations from the current list price per product."""
    return products.invoice_price_deviations(Store.open(spark, location))


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from ordered quantities and billed unit prices."""
    return products.price_elasticity(Store.open(spark, location))


def customer_value_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer with orders."""
    return customers.rfm_scores(Store.open(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-order month."""
    return customers.cohort_retention(Store.open(spark, location))


def customer_households(spark: SparkSession, location: str) -> DataFrame:
    """Group customers into households by shared payment accounts and phone numbers."""
    return customers.resolve_households(Store.open(spark, location))


def daily_stock_balance(spark: SparkSession, location: str) -> DataFrame:
    """Return daily inflow, outflow and closing stock per product."""
    return stock.daily_balance(Store.open(spark, location))


def stockout_periods(spark: SparkSession, location: str) -> DataFrame:
    """Find the periods in which a product was out of stock or oversold."""
    return stock.stockout_periods(Store.open(spark, location))


def stock_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Return stock value at list price and at mean cost, per category and pet type."""
    return stock.valuation(Store.open(spark, location))


def reorder_report(spark: SparkSession, location: str) -> DataFrame:
    """Return reorder quantities for products with less than 30 days of stock cover."""
    return stock.reorder_report(Store.open(spark, location))


def monthly_gross_profit(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue, cost of goods sold and gross profit per month and category."""
    return costing.monthly_gross_profit(Store.open(spark, location))


def vendor_price_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Compare each vendor's mean cost for a product with the cheapest vendor's."""
    return costing.vendor_prices(Store.open(spark, location))


def margin_at_time_of_sale(spark: SparkSession, location: str) -> DataFrame:
    """Compute each billed line's margin using the purchase cost as of the order time."""
    return costing.margin_at_time_of_sale(Store.open(spark, location))


def fifo_cost_of_issues(spark: SparkSession, location: str) -> DataFrame:
    """Compute the cost of each sales issue by matching it to receipts in FIFO order."""
    return costing.fifo_cost_of_issues(Store.open(spark, location))


def moving_average_cost(spark: SparkSession, location: str) -> DataFrame:
    """Compute the perpetual moving-average cost per product."""
    return costing.moving_average_cost(Store.open(spark, location))


def account_statements(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly statements with opening and closing balances for each account."""
    return money.account_statements(Store.open(spark, location))


def unregistered_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Summarize debits, credits and activity for unregistered accounts."""
    return money.unregistered_accounts(Store.open(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_frequent_product_pairs(Store.open(spark, location))


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Find itemsets of three or more products that co-occur in at least five orders."""
    return baskets.find_bundle_candidates(Store.open(spark, location))


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall."""
    return estimates.distinct_buyers(Store.open(spark, location))


def approx_unit_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of billed unit prices per category."""
    return estimates.unit_price_quantiles(Store.open(spark, location))


def approx_busiest_products(spark: SparkSession, location: str) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the stock ledger."""
    return estimates.find_heavy_hitter_products(Store.open(spark, location))


def stock_aging(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate stock on hand by category and age since receipt."""
    return stock.aging(Store.open(spark, location))


def stock_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Compute stock turnover per category over the last year."""
    return stock.turnover(Store.open(spark, location))


def receivables_aging(spark: SparkSession, location: str) -> DataFrame:
    """Return outstanding balances per customer and invoice age band."""
    return money.receivables_aging(Store.open(spark, location))
