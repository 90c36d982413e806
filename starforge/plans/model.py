"""Data model for the property records, their star schema and the warehouse tables."""

from starforge.functions import documents
from starforge.specs import CellRules, DimensionSpec, StarSpec, TableSpec

UNKNOWN = "unknown"
AMOUNT = "decimal(38,6)"

# Maps each record column to its source JSON key and data type.
SCALAR_FIELDS = {
    "id": ("id", "string"),
    "address_line2": ("addressLine2", "string"),
    "city": ("city", "string"),
    "state": ("state", "string"),
    "zip_code": ("zipCode", "string"),
    "county": ("county", "string"),
    "property_type": ("propertyType", "string"),
    "bedrooms": ("bedrooms", "double"),
    "bathrooms": ("bathrooms", "double"),
    "square_footage": ("squareFootage", "double"),
    "lot_size": ("lotSize", "double"),
    "year_built": ("yearBuilt", "double"),
    "assessor_id": ("assessorID", "string"),
    "legal_description": ("legalDescription", "string"),
    "subdivision": ("subdivision", "string"),
    "zoning": ("zoning", "string"),
    "last_sale_date": ("lastSaleDate", "string"),
    "last_sale_price": ("lastSalePrice", "double"),
    "owner_occupied": ("ownerOccupied", "boolean"),
}
NESTED_FIELDS = {
    "features": ("features", "json"),
    "tax_assessments": ("taxAssessments", "json"),
    "property_taxes": ("propertyTaxes", "json"),
    "history": ("history", "json"),
    "owner": ("owner", "json"),
    "hoa": ("hoa", "json"),
}
RECORD_FIELDS = SCALAR_FIELDS | NESTED_FIELDS
SOURCE_KEYS = {name: key for name, (key, _) in RECORD_FIELDS.items()}

# Defaults for missing values. The ID, city, state and ZIP code are never filled.
DEFAULTS = {
    "address_line2": UNKNOWN,
    "county": UNKNOWN,
    "property_type": UNKNOWN,
    "bedrooms": 0.0,
    "bathrooms": 0.0,
    "square_footage": 0.0,
    "lot_size": 0.0,
    "year_built": 0.0,
    "assessor_id": UNKNOWN,
    "legal_description": UNKNOWN,
    "subdivision": UNKNOWN,
    "zoning": UNKNOWN,
    "last_sale_date": UNKNOWN,
    "last_sale_price": 0.0,
    "owner_occupied": 0.0,
}

DIM_LOCATION = TableSpec(
    "dim_location",
    {
        "location_id": "bigint",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "county": "string",
    },
    rules=CellRules(truncate_numerals=True),
)
DIM_SALE = TableSpec(
    "dim_sale",
    {"sales_id": "bigint", "last_sale_date": "date", "last_sale_price": AMOUNT},
    rules=CellRules(null_words=[UNKNOWN], ignore_case=True),
    by_name=True,
)
DIM_FEATURES = TableSpec(
    "dim_features",
    {"features_id": "bigint", "features": "string"},
    rules=CellRules(truncate_numerals=True),
)
FACT_PROPERTY = TableSpec(
    "fact_property",
    {
        "id": "string",
        "location_id": "bigint",
        "sales_id": "bigint",
        "features_id": "bigint",
        "bedrooms": "int",
        "bathrooms": "int",
        "square_footage": AMOUNT,
        "lot_size": AMOUNT,
        "year_built": "int",
        "assessor_id": "string",
        "legal_description": "string",
        "subdivision": "string",
        "zoning": "string",
        "last_sale_date": "date",
        "last_sale_price": AMOUNT,
        "owner_occupied": AMOUNT,
    },
    foreign_keys={
        "location_id": DIM_LOCATION,
        "sales_id": DIM_SALE,
        "features_id": DIM_FEATURES,
    },
    rules=CellRules(null_words=[UNKNOWN], truncate_numerals=True),
    ignored=["hoa"],
)
TABLES = [DIM_LOCATION, DIM_SALE, DIM_FEATURES, FACT_PROPERTY]

LOCATION = DimensionSpec(
    DIM_LOCATION.name, "location_id", ["city", "state", "zip_code", "county"]
)
SALE = DimensionSpec(DIM_SALE.name, "sales_id", ["last_sale_date", "last_sale_price"])
FEATURES = DimensionSpec(
    DIM_FEATURES.name,
    "features_id",
    ["features"],
    normalisers={"features": documents.normalise},
)
# The sale dimension is nearly as large as the fact table, so it is joined last, after the long
# string columns of the other two dimensions have been replaced with surrogate keys.
PROPERTY_STAR = StarSpec(
    fact_name=FACT_PROPERTY.name,
    order="record_seq",
    defaults=DEFAULTS,
    dimensions=[LOCATION, FEATURES, SALE],
    fact_columns=list(FACT_PROPERTY.columns),
)
