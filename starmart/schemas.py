"""Column lists, declared types and the retail cleaning vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

LANDING_COLUMNS = ("_source_file", "_ingested_at")

CUSTOMER_COLUMNS = (
    "CustomerID", "FirstName", "LastName", "DOB", "Gender", "Phone", "Email",
    "Country", "City", "Postcode", "RegistrationDate",
)
PRODUCT_COLUMNS = (
    "ProductID", "Category", "Brand", "CostPrice", "SellingPrice", "Weight", "SupplierID",
)
ORDER_COLUMNS = (
    "OrderID", "CustomerID", "ProductID", "Quantity", "OrderDate", "Status", "PaymentMethod",
)

# Column names of the later product feed, mapped to the canonical product columns.
PRODUCT_V2_ALIASES = {
    "product_id": "ProductID",
    "category": "Category",
    "brand_name": "Brand",
    "cost_price": "CostPrice",
    "sell_price": "SellingPrice",
    "weight_kg": "Weight",
    "supplier_ref": "SupplierID",
}

# Spellings of the one country in the customer feed that mean the United Kingdom.
COUNTRY_ALIASES = {
    "UK": "United Kingdom",
    "U.K.": "United Kingdom",
    "GB": "United Kingdom",
    "Great Britain": "United Kingdom",
    "England": "United Kingdom",
}

# Placeholder texts that label scrubbing turns into NULL, compared in lower case.
PLACEHOLDER_TOKENS = ("", "-", "--", "n/a", "na", "null", "none", "nil", "nan", "unknown", "?")

# Upper-cased gender spellings and the label each one maps to; anything else is NULL.
GENDER_ALIASES = {
    "M": "Male",
    "MALE": "Male",
    "F": "Female",
    "FEMALE": "Female",
    "OTHER": "Other",
    "NON-BINARY": "Other",
    "NONBINARY": "Other",
    "X": "Other",
}

# The report's filterable columns of the analytics table, in display order.
FILTER_COLUMNS = (
    "Year", "Month", "Category", "Brand", "PaymentMethod", "Gender", "Status", "City",
)
METRICS = ("Revenue", "Profit", "Quantity")

MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
)

SILVER_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("CustomerID", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("DOB", T.DateType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Phone", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Postcode", T.StringType()),
    T.StructField("RegistrationDate", T.DateType()),
])

ANALYTICS_COLUMNS = (
    "Year", "Month", "Category", "Brand", "PaymentMethod", "Gender", "Status", "City",
    "CustomerName", "CustomerKey", "ProductKey", "Revenue", "Profit", "Quantity",
)
