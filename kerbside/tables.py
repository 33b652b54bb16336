"""The food-truck warehouse's tables: raw sources, staging, dimensions, fact, report.

Raw specs keep the source systems' types, including the mistyped ones (ids as
floats, amounts and times as text); staging specs hold the repaired types.
Money in staging and the warehouse is ``decimal(10,2)``.
"""

from __future__ import annotations

from kerbside.spec import TableSpec, columns

PII_NAME = {"pii": "NAME"}
PII_EMAIL = {"pii": "EMAIL"}
PII_PHONE = {"pii": "PHONE_NUMBER"}
PII_BIRTHDAY = {"pii": "BIRTHDAY"}

PRODUCT = {"data_domain": "Product", "data_classification": "Internal"}
SALES = {"data_domain": "Sales", "data_classification": "Internal"}
CUSTOMER = {"data_domain": "Customer", "data_classification": "Restricted"}

LOAD_COLS = (
    ("_load_ts", "timestamp_ntz", "Time the staging load ran"),
    ("_source_table", "string", "Raw table the row was staged from"),
)
DW_COLS = (
    ("_dw_load_ts", "timestamp_ntz", "Time the row was first loaded into the warehouse"),
    ("_dw_update_ts", "timestamp_ntz", "Time the row was last written by a warehouse load"),
)

# --------------------------------------------------------------------------- raw

RAW_COUNTRY = TableSpec(
    "country",
    columns(
        ("country_id", "bigint", "Country identifier; repeats once per city"),
        ("country", "string", "Country name"),
        ("iso_currency", "string", "ISO 4217 currency code"),
        ("iso_country", "string", "ISO 3166 country code"),
        ("city_id", "bigint", "City identifier"),
        ("city", "string", "City name"),
        ("city_population", "string", "City population as sent, as text"),
    ),
    "Raw country and city list, one row per city",
)

RAW_FRANCHISE = TableSpec(
    "franchise",
    columns(
        ("franchise_id", "bigint", "Franchise identifier; 1 is the company itself"),
        ("first_name", "string", "Franchisee first name"),
        ("last_name", "string", "Franchisee last name"),
        ("city", "string", "Franchise city"),
        ("country", "string", "Franchise country"),
        ("e_mail", "string", "Franchisee e-mail"),
        ("phone_number", "string", "Franchisee phone number"),
    ),
    "Raw franchise list",
)

RAW_LOCATION = TableSpec(
    "locations",
    columns(
        ("location_id", "bigint", "Selling location identifier"),
        ("placekey", "string", "Universal place identifier"),
        ("location", "string", "Location name or address"),
        ("city", "string", "City of the location"),
        ("region", "string", "State, province or region"),
        ("iso_country_code", "string", "ISO country code"),
        ("country", "string", "Country name"),
    ),
    "Raw selling locations",
)

MENU_BASE = (
    ("menu_id", "bigint", "Menu identifier"),
    ("menu_type_id", "bigint", "Menu type identifier, one per truck brand"),
    ("menu_type", "string", "Menu type, such as the cuisine"),
    ("truck_brand_name", "string", "Truck brand selling the item"),
    ("menu_item_id", "bigint", "Menu item identifier, the natural key"),
    ("menu_item_name", "string", "Menu item name"),
    ("item_category", "string", "Item category, such as Main or Beverage"),
    ("item_subcategory", "string", "Item subcategory, such as Hot Option"),
)

RAW_MENU = TableSpec(
    "menu",
    columns(
        *MENU_BASE,
        ("cost_of_goods_usd", "decimal(38,4)", "Cost of goods in US dollars"),
        ("sale_price_usd", "decimal(38,4)", "Sale price in US dollars"),
        ("menu_item_health_metrics_obj", "string", "Health metrics as JSON text"),
    ),
    "Raw menu, one row per menu item",
)

RAW_TRUCK = TableSpec(
    "truck",
    columns(
        ("truck_id", "bigint", "Truck identifier"),
        ("menu_type_id", "bigint", "Brand of the truck"),
        ("primary_city", "string", "City the truck mostly serves"),
        ("region", "string", "Region of the primary city"),
        ("iso_region", "string", "ISO region code"),
        ("country", "string", "Country of the truck"),
        ("iso_country_code", "string", "ISO country code"),
        ("franchise_flag", "bigint", "1 when run by a franchisee"),
        ("year", "bigint", "Model year"),
        ("make", "string", "Vehicle make"),
        ("model", "string", "Vehicle model"),
        ("ev_flag", "bigint", "1 for an electric vehicle"),
        ("franchise_id", "bigint", "Franchise running the truck; 1 when company-owned"),
        ("truck_opening_date", "date", "Date the truck started selling"),
    ),
    "Raw truck fleet",
)

RAW_ORDER_HEADER = TableSpec(
    "order_header",
    columns(
        ("order_id", "bigint", "Order identifier"),
        ("truck_id", "bigint", "Truck that took the order"),
        ("location_id", "double", "Selling location, an integer id sent as a float"),
        ("customer_id", "bigint", "Loyalty member; NULL for non-members"),
        ("discount_id", "string", "Discount code"),
        ("shift_id", "bigint", "Shift: 1 is 08:00-16:00, 2 is 16:00-23:00"),
        ("shift_start_time", "string", "Shift start, HH:mm:ss"),
        ("shift_end_time", "string", "Shift end, HH:mm:ss"),
        ("order_channel", "string", "Channel the order came through"),
        ("order_ts", "timestamp_ntz", "Time the order was placed"),
        ("served_ts", "string", "Time the order was served, as text"),
        ("order_currency", "string", "Currency of the order amounts"),
        ("order_amount", "decimal(38,4)", "Order amount before tax"),
        ("order_tax_amount", "string", "Tax amount, as text"),
        ("order_discount_amount", "string", "Discount amount, as text"),
        ("order_total", "decimal(38,4)", "Order total"),
    ),
    "Raw order headers as sent by the till, one row per order",
)

RAW_ORDER_DETAIL = TableSpec(
    "order_detail",
    columns(
        ("order_detail_id", "bigint", "Order line identifier"),
        ("order_id", "bigint", "Order the line belongs to"),
        ("menu_item_id", "bigint", "Menu item sold"),
        ("discount_id", "string", "Discount code"),
        ("line_number", "bigint", "Line number within the order"),
        ("quantity", "bigint", "Quantity sold"),
        ("unit_price", "decimal(38,4)", "Price of one unit"),
        ("price", "decimal(38,4)", "Price of the line"),
        ("order_item_discount_amount", "string", "Line discount, as text"),
    ),
    "Raw order lines, one row per line",
)

CUSTOMER_ATTRS = (
    ("first_name", "string", "Member first name", PII_NAME),
    ("last_name", "string", "Member last name", PII_NAME),
    ("city", "string", "Member city"),
    ("country", "string", "Member country"),
    ("postal_code", "string", "Postal code, leading zeros kept"),
    ("preferred_language", "string", "Preferred language"),
    ("gender", "string", "Gender"),
    ("favourite_brand", "string", "Favourite truck brand"),
    ("marital_status", "string", "Marital status"),
)

RAW_CUSTOMER_LOYALTY = TableSpec(
    "customer_loyalty",
    columns(
        ("customer_id", "bigint", "Loyalty member identifier"),
        *CUSTOMER_ATTRS,
        ("children_count", "string", "Number of children, as text"),
        ("sign_up_date", "date", "Date the member signed up"),
        ("birthday_date", "date", "Member birthday", PII_BIRTHDAY),
        ("e_mail", "string", "Member e-mail", PII_EMAIL),
        ("phone_number", "string", "Member phone number", PII_PHONE),
    ),
    "Raw loyalty members, a full snapshot",
)

RAW_TRUCK_REVIEWS = TableSpec(
    "truck_reviews",
    columns(
        ("order_id", "bigint", "Order reviewed"),
        ("language", "string", "Language of the review"),
        ("source", "string", "Where the review was written"),
        ("review", "string", "Review text"),
        ("review_id", "bigint", "Review identifier"),
    ),
    "Raw truck reviews",
)

LANDING_FILES = TableSpec(
    "landing_files",
    columns(
        ("file_name", "string", "Name of the file in the landing folder"),
        ("table_name", "string", "Raw table it belongs to"),
        ("status", "string", "loaded, or rejected because of malformed rows"),
        ("rows_loaded", "bigint", "Rows added to the raw table"),
        ("malformed_rows", "bigint", "Rows that could not be read"),
        ("run_ts", "timestamp_ntz", "Time of the run that tried the file"),
    ),
    "Record of the landing files tried by each run",
)

RAW_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        RAW_COUNTRY,
        RAW_FRANCHISE,
        RAW_LOCATION,
        RAW_MENU,
        RAW_TRUCK,
        RAW_ORDER_HEADER,
        RAW_ORDER_DETAIL,
        RAW_CUSTOMER_LOYALTY,
        RAW_TRUCK_REVIEWS,
    )
}

# ----------------------------------------------------------------------- staging

STG_COUNTRY = TableSpec(
    "stg_country",
    columns(
        ("country_id", "bigint", "Country identifier"),
        ("country", "string", "Country name, trimmed"),
        ("iso_currency", "string", "ISO 4217 currency code, trimmed"),
        ("iso_country", "string", "ISO 3166 country code, trimmed"),
        ("city_id", "bigint", "City identifier"),
        ("city", "string", "City name, trimmed"),
        ("city_population", "bigint", "City population; NULL when not a plain integer"),
        *LOAD_COLS,
    ),
    "Cleaned country and city list. Source: raw country",
)

STG_LOCATION = TableSpec(
    "stg_location",
    columns(
        ("location_id", "bigint", "Selling location identifier"),
        ("placekey", "string", "Universal place identifier, trimmed"),
        ("location", "string", "Location name, trimmed"),
        ("city", "string", "City, trimmed"),
        ("region", "string", "Region, trimmed"),
        ("iso_country_code", "string", "ISO country code, trimmed"),
        ("country", "string", "Country, trimmed"),
        *LOAD_COLS,
    ),
    "Cleaned selling locations. Source: raw locations",
)

MENU_STAGED = (
    *MENU_BASE,
    ("cost_of_goods_usd", "decimal(10,2)", "Cost of goods in US dollars, in cents"),
    ("sale_price_usd", "decimal(10,2)", "Sale price in US dollars, in cents"),
    ("is_dairy_free_flag", "boolean", "True when the item is dairy free"),
    ("is_gluten_free_flag", "boolean", "True when the item is gluten free"),
    ("is_healthy_flag", "boolean", "True when the item is marked healthy"),
    ("is_nut_free_flag", "boolean", "True when the item is nut free"),
    ("ingredients", "string", "Ingredients joined by commas"),
)

STG_MENU = TableSpec(
    "stg_menu",
    columns(*MENU_STAGED, *LOAD_COLS),
    "Cleaned menu with dietary flags flattened from JSON. Source: raw menu",
    PRODUCT,
)

STG_ORDER_HEADER = TableSpec(
    "stg_order_header",
    columns(
        ("order_id", "bigint", "Order identifier"),
        ("truck_id", "bigint", "Truck that took the order"),
        ("location_id", "bigint", "Selling location, rounded to an integer id"),
        ("customer_id", "bigint", "Loyalty member; NULL for non-members"),
        ("discount_id", "string", "Discount code, trimmed"),
        ("shift_id", "bigint", "Shift identifier"),
        ("shift_start_time", "string", "Shift start, HH:mm:ss"),
        ("shift_end_time", "string", "Shift end, HH:mm:ss"),
        ("order_channel", "string", "Order channel, trimmed"),
        ("order_ts", "timestamp_ntz", "Time the order was placed"),
        ("served_ts", "timestamp_ntz", "Time the order was served; NULL when unknown"),
        ("order_currency", "string", "Currency of the order, trimmed"),
        ("order_amount", "decimal(10,2)", "Order amount before tax"),
        ("order_tax_amount", "decimal(10,2)", "Tax amount; NULL when not a number"),
        ("order_discount_amount", "decimal(10,2)", "Discount amount; NULL when not a number"),
        ("order_total", "decimal(10,2)", "Order total"),
        *LOAD_COLS,
    ),
    "Cleaned order headers. Source: raw order_header",
    SALES,
)

STG_ORDER_DETAIL = TableSpec(
    "stg_order_detail",
    columns(
        ("order_detail_id", "bigint", "Order line identifier"),
        ("order_id", "bigint", "Order the line belongs to"),
        ("menu_item_id", "bigint", "Menu item sold"),
        ("discount_id", "string", "Discount code, trimmed"),
        ("line_number", "bigint", "Line number within the order"),
        ("quantity", "bigint", "Quantity sold"),
        ("unit_price", "decimal(10,2)", "Price of one unit"),
        ("price", "decimal(10,2)", "Price of the line"),
        ("order_item_discount_amount", "decimal(10,2)", "Line discount; NULL when not a number"),
        *LOAD_COLS,
    ),
    "Cleaned order lines. Source: raw order_detail",
    SALES,
)

CUSTOMER_STAGED = (
    ("customer_id", "bigint", "Loyalty member identifier"),
    *CUSTOMER_ATTRS,
    ("children_count", "bigint", "Number of children; NULL when undisclosed or 5+"),
    ("sign_up_date", "date", "Date the member signed up"),
    ("birthday_date", "date", "Member birthday", PII_BIRTHDAY),
    ("e_mail", "string", "Member e-mail", PII_EMAIL),
    ("phone_number", "string", "Member phone number", PII_PHONE),
)

STG_CUSTOMER_LOYALTY = TableSpec(
    "stg_customer_loyalty",
    columns(*CUSTOMER_STAGED, *LOAD_COLS),
    "Cleaned loyalty members. Source: raw customer_loyalty",
    CUSTOMER,
)

STAGING_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        STG_MENU,
        STG_ORDER_HEADER,
        STG_ORDER_DETAIL,
        STG_CUSTOMER_LOYALTY,
        STG_COUNTRY,
        STG_LOCATION,
    )
}

# --------------------------------------------------------------------- warehouse

DIM_DATE = TableSpec(
    "dim_date",
    columns(
        ("dim_date_sk", "bigint", "Surrogate key: days since the calendar start, plus one"),
        ("date", "date", "Calendar date"),
        ("year", "bigint", "Calendar year"),
        ("quarter", "string", "Quarter label, Q1 to Q4"),
        ("month_name", "string", "Full month name"),
        ("month_start_date", "date", "First day of the month"),
        ("month_number", "bigint", "Month number, 1 to 12"),
        ("week_of_year", "bigint", "ISO week of the year"),
        ("day_of_month", "bigint", "Day of the month, 1 to 31"),
        ("day_of_week", "bigint", "Day of the week, 0 for Monday to 6 for Sunday"),
        ("day_name", "string", "Full day name"),
        ("is_weekend", "boolean", "True on Saturday and Sunday"),
        *DW_COLS,
    ),
    "Calendar dimension, one row per day",
)

DIM_LOCATION = TableSpec(
    "dim_location",
    columns(
        ("dim_location_sk", "bigint", "Surrogate key"),
        ("location_id", "bigint", "Natural key from source"),
        ("placekey", "string", "Universal place identifier"),
        ("location", "string", "Location name or address"),
        ("city", "string", "City name"),
        ("region", "string", "State, province or region"),
        ("iso_country_code", "string", "ISO country code"),
        ("country", "string", "Country name"),
        ("iso_currency", "string", "ISO currency code of the country"),
        ("city_population", "bigint", "City population"),
        *DW_COLS,
    ),
    "Location dimension combining location and country attributes",
)

DIM_MENU = TableSpec(
    "dim_menu",
    columns(
        ("dim_menu_sk", "bigint", "Surrogate key of the version"),
        ("menu_item_id", "bigint", "Natural key from source"),
        *[c for c in MENU_STAGED if c[0] != "menu_item_id"],
        ("valid_from", "timestamp_ntz", "Start of the version's validity, inclusive"),
        ("valid_to", "timestamp_ntz", "End of the version's validity, exclusive; 9999-12-31 while open"),
        ("is_current", "boolean", "True for the version in force now"),
        *DW_COLS,
    ),
    "Menu item dimension with type-2 version history",
    PRODUCT,
)

MENU_SNAPSHOTS = TableSpec(
    "menu_snapshots",
    columns(*MENU_STAGED, ("effective_from", "timestamp_ntz", "Time from which the snapshot holds")),
    "Every staged menu snapshot with the time it took effect",
    PRODUCT,
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    columns(
        ("dim_customer_sk", "bigint", "Surrogate key"),
        *CUSTOMER_STAGED,
        ("is_deleted", "boolean", "True when the member left the source snapshot"),
        *DW_COLS,
    ),
    "Loyalty member dimension, type 1 with soft deletes",
    CUSTOMER,
)

FACT_ORDER_LINE = TableSpec(
    "fact_order_line",
    columns(
        ("order_detail_id", "bigint", "Order line identifier, the natural key"),
        ("order_id", "bigint", "Order identifier, a degenerate key"),
        ("dim_menu_sk", "bigint", "Menu version sold"),
        ("dim_customer_sk", "bigint", "Loyalty member; NULL for non-members and unknown ids"),
        ("dim_location_sk", "bigint", "Selling location"),
        ("dim_date_sk", "bigint", "Order date"),
        ("truck_id", "bigint", "Truck that took the order"),
        ("discount_id", "string", "Line discount code"),
        ("order_channel", "string", "Order channel"),
        ("line_number", "bigint", "Line number within the order"),
        ("quantity", "bigint", "Quantity sold"),
        ("unit_price", "decimal(10,2)", "Price of one unit"),
        ("line_price", "decimal(10,2)", "Price of the line; the revenue measure"),
        ("cogs_amount", "decimal(10,2)", "Cost of goods: version cost times quantity"),
        ("discount_amount", "decimal(10,2)", "Line discount"),
        ("order_amount", "decimal(10,2)", "Order amount, repeated on each line; not additive"),
        ("order_tax_amount", "decimal(10,2)", "Order tax, repeated on each line; not additive"),
        ("order_total", "decimal(10,2)", "Order total, repeated on each line; not additive"),
        *DW_COLS,
    ),
    "Order line fact, one row per order line",
    SALES,
)

LINE_QUARANTINE = TableSpec(
    "line_quarantine",
    columns(
        ("order_detail_id", "bigint", "Order line left out of the fact"),
        ("order_id", "bigint", "Order of the line"),
        ("reason", "string", "no_header, conflicting_line or conflicting_header"),
        ("row_count", "bigint", "Staged rows with this line id, repeats included"),
    ),
    "Order lines held back from the fact load, with the reason",
    SALES,
)

FACT_LINE_CHANGES = TableSpec(
    "fact_line_changes",
    columns(
        ("change", "string", "inserted, updated or removed"),
        ("order_month", "string", "Order month after the load, yyyy-MM or undated; NULL when removed"),
        ("previous_month", "string", "Order month before the load, yyyy-MM or undated; NULL when inserted"),
    )
    + FACT_ORDER_LINE.columns,
    "Order lines that the last order feed changed, as they are now, or were when removed",
    SALES,
)

FACT_COST_CHANGES = TableSpec(
    "fact_cost_changes",
    columns(
        ("order_detail_id", "bigint", "Order line"),
        ("menu_item_id", "bigint", "Menu item sold"),
        ("month_start_date", "date", "First day of the order month"),
        ("order_month", "string", "Month that the fact stores the line under, yyyy-MM or undated"),
        ("dim_menu_sk", "bigint", "Menu version after the change"),
        ("cogs_before", "decimal(10,2)", "Cost of goods before the change"),
        ("cogs_after", "decimal(10,2)", "Cost of goods after the change"),
    ),
    "Order lines that the last menu snapshot pointed to another version or cost",
    SALES,
)

LIVE_ORDER_SALES = TableSpec(
    "live_order_sales",
    columns(
        ("order_id", "bigint", "Order identifier"),
        ("truck_id", "bigint", "Truck that took the order"),
        ("hour_start", "timestamp_ntz", "Order time, cut to the full hour"),
        ("quantity", "bigint", "Units sold"),
        ("revenue", "decimal(38,2)", "Sum of the order's line prices"),
    ),
    "What each order adds to the live sales board",
    SALES,
)

LIVE_TRUCK_SALES = TableSpec(
    "live_truck_sales",
    columns(
        ("truck_id", "bigint", "Truck"),
        ("hour_start", "timestamp_ntz", "First moment of the hour"),
        ("orders", "bigint", "Orders placed"),
        ("quantity", "bigint", "Units sold"),
        ("revenue", "decimal(38,2)", "Sum of line prices"),
    ),
    "Live sales per truck and hour, current after every batch of the order streams",
    SALES,
)

MEMBER_QUARANTINE = TableSpec(
    "member_quarantine",
    columns(
        *CUSTOMER_STAGED,
        ("reason", "string", "Why the row was held back: conflicting_member"),
        ("differing_columns", "string", "Columns in which the member's rows differ, joined by commas"),
        ("row_count", "bigint", "The member's staged rows, repeats included"),
        ("distinct_rows", "bigint", "The member's differing staged rows"),
    ),
    "Staged rows of members held back from the customer dimension, with the reason",
    CUSTOMER,
)

WAREHOUSE_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (DIM_DATE, DIM_LOCATION, DIM_MENU, DIM_CUSTOMER, FACT_ORDER_LINE, LINE_QUARANTINE)
}

# ------------------------------------------------------------------------ report

RPT_MONTHLY_MENU_SALES = TableSpec(
    "rpt_monthly_menu_sales",
    columns(
        ("year", "bigint", "Calendar year"),
        ("quarter", "string", "Quarter label, Q1 to Q4"),
        ("month_name", "string", "Full month name"),
        ("month_start_date", "date", "First day of the month"),
        ("city", "string", "City of the selling location"),
        ("country", "string", "Country of the selling location"),
        ("menu_item_name", "string", "Menu item name"),
        ("item_category", "string", "Item category"),
        ("item_subcategory", "string", "Item subcategory"),
        ("truck_brand_name", "string", "Truck brand"),
        ("total_quantity_sold", "bigint", "Units sold"),
        ("total_revenue", "decimal(38,2)", "Sum of line prices, in order currency"),
        ("total_cogs", "decimal(38,2)", "Sum of cost of goods"),
        ("total_margin", "decimal(38,2)", "Revenue minus cost of goods"),
        ("margin_pct", "decimal(38,2)", "Margin as a percent of revenue, 2 places"),
    ),
    "Monthly quantity, revenue, cost and margin by menu item, brand, city and country",
    SALES,
)

STORED_MONTHLY_SALES = TableSpec(
    "monthly_menu_sales",
    RPT_MONTHLY_MENU_SALES.columns + columns(("report_ts", "timestamp_ntz", "Time the month was last computed")),
    "The monthly menu sales report as stored, one partition per month",
    SALES,
)
