"""Schemas of the twelve input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LOCATION_DATE_FIELDS = {
    "location_code": TEXT,
    "continent": TEXT,
    "location": TEXT,
    "date": TIMESTAMP,
}
_CASE_METRIC_FIELDS = {
    "population": DOUBLE,
    "total_cases": DOUBLE,
    "new_cases": DOUBLE,
    "total_deaths": TEXT,
    "new_deaths": TEXT,
}

SCHEMAS = {
    "daily_cases": _build_schema(**_LOCATION_DATE_FIELDS, **_CASE_METRIC_FIELDS),
    "daily_vaccinations": _build_schema(
        **_LOCATION_DATE_FIELDS,
        people_vaccinated=TEXT,
        people_fully_vaccinated=TEXT,
        total_boosters=TEXT,
    ),
    "case_revisions": _build_schema(
        revision_id=BIGINT,
        revised_at=TIMESTAMP,
        retracted=BOOLEAN,
        **_LOCATION_DATE_FIELDS,
        **_CASE_METRIC_FIELDS,
    ),
    "property_sales": _build_schema(
        unique_id=BIGINT,
        parcel_id=TEXT,
        property_address=TEXT,
        sale_date=TIMESTAMP,
        sale_price=DOUBLE,
        legal_reference=TEXT,
        sold_as_vacant=TEXT,
        owner_address=TEXT,
        tax_district=TEXT,
        land_use=TEXT,
        acreage=DOUBLE,
        year_built=INT,
        bedrooms=INT,
    ),
    "deed_export_lines": _build_schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
    "installment_plan": _build_schema(
        merchant_id=BIGINT,
        contract_number=BIGINT,
        client_id=BIGINT,
        phone_id=BIGINT,
        color_id=BIGINT,
        qu_inst=INT,
        inst=INT,
        date_purch=DATE,
    ),
    "payments": _build_schema(
        merchant_id=BIGINT,
        contract_number=BIGINT,
        date_payment=DATE,
        payment=INT,
        booked_at=TIMESTAMP,
    ),
    "buyers": _build_schema(client_id=BIGINT, client_name=TEXT),
    "merchants": _build_schema(merchant_id=BIGINT, merchant_name=TEXT),
    "phones": _build_schema(phone_id=BIGINT, brand_id=BIGINT, phone_name=TEXT),
    "brands": _build_schema(brand_id=BIGINT, brand_name=TEXT),
    "colors": _build_schema(color_id=BIGINT, color_name=TEXT),
}
