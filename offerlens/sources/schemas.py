"""Explicit table schemas. Schema inference needs an extra scan and mistypes all-null columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DEGREES = DoubleType()
AMOUNT = DecimalType(18, 2)
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_FIELDS = {
    "platform": TEXT,
    "observed_at": LOCAL_TIME,
    "scrape_status": TEXT,
    "error_message": TEXT,
    "address_id": TEXT,
    "city": TEXT,
    "zone": TEXT,
    "zone_type": TEXT,
    "full_address": TEXT,
    "product_id": TEXT,
    "product_name": TEXT,
    "product_category": TEXT,
    "restaurant": TEXT,
    "price_product": AMOUNT,
    "delivery_fee": AMOUNT,
    "service_fee": AMOUNT,
    "estimated_delivery_min": INT,
    "estimated_delivery_max": INT,
    "discounts_active": TEXT_ARRAY,
    "restaurant_available": BOOLEAN,
    "final_price_total": AMOUNT,
    "screenshot_path": TEXT,
}

TABLE_SCHEMAS = {
    "platforms": schema(
        platform=TEXT,
        platform_label=TEXT,
        ord=INT,
        service_rate=DecimalType(4, 2),
        fee_rule=TEXT,
    ),
    "zone_types": schema(zone_type=TEXT, ord=INT, zone_label=TEXT),
    "listed_cities": schema(city=TEXT, ord=INT),
    "products": schema(
        product_id=TEXT,
        pos=INT,
        product_name=TEXT,
        category=TEXT,
        restaurant=TEXT,
        search_terms=TEXT_ARRAY,
        reference_price_mxn=INT,
        notes=TEXT,
    ),
    "addresses": schema(
        address_id=TEXT,
        list_id=LONG,
        pos=INT,
        city=TEXT,
        zone=TEXT,
        zone_type=TEXT,
        full_address=TEXT,
        lat=DEGREES,
        lng=DEGREES,
        cp=TEXT,
        address_label=TEXT,
        landmark=TEXT,
    ),
    "runs": schema(
        run_id=LONG,
        started_at=LOCAL_TIME,
        list_id=LONG,
        platform_keys=TEXT_ARRAY,
        product_ids=TEXT_ARRAY,
        address_limit=INT,
        normalised=BOOLEAN,
    ),
    "observations": schema(run_id=LONG, **RECORD_FIELDS, loaded_at=LOCAL_TIME),
    "snapshot_files": schema(
        file_id=LONG, folder=TEXT, file_name=TEXT, written_at=LOCAL_TIME, body=TEXT
    ),
    "visits": schema(
        visit_id=LONG,
        run_id=LONG,
        platform=TEXT,
        address_id=TEXT,
        visited_at=LOCAL_TIME,
        site_loaded=BOOLEAN,
        failure=TEXT,
    ),
    "captures": schema(
        capture_id=LONG,
        visit_id=LONG,
        restaurant=TEXT,
        captured_at=LOCAL_TIME,
        card_texts=TEXT_ARRAY,
        fee_texts=TEXT_ARRAY,
        eta_texts=TEXT_ARRAY,
        promo_texts=TEXT_ARRAY,
        screenshot_path=TEXT,
    ),
    "menu_lines": schema(capture_id=LONG, pos=INT, line_text=TEXT),
    "funnel_days": schema(
        address_id=TEXT, funnel_date=DATE, channel=TEXT, n_sessions=INT, n_orders=INT
    ),
}
