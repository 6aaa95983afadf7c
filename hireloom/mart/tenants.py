"""Look up the tenant's key in the shared tenant dimension. An unknown tenant has a null key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hireloom.operators.joins import left_cross_join
from hireloom.staging.loading import TENANT_COLUMN


def customer_key(customers: DataFrame, tenant: str) -> Column:
    """Return the tenant's key as a scalar subquery, for tables with a unique grain.

    If the tenant has multiple rows, the maximum key is used.
    """
    return _get_customer_keys(customers, tenant).agg(F.max("customer_key")).scalar()


def with_customer_key(df: DataFrame, customers: DataFrame, tenant: str) -> DataFrame:
    """Add `customer_key`. Rows are duplicated if the tenant has multiple rows in `customers`."""
    return left_cross_join(df, _get_customer_keys(customers, tenant))


def _get_customer_keys(customers: DataFrame, tenant: str) -> DataFrame:
    return customers.filter(col(TENANT_COLUMN) == tenant).select("customer_key")
