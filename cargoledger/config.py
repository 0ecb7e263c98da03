"""Fixed vocabulary of the freight reports: currencies, markers, header maps."""

from __future__ import annotations

# Reporting currencies: the base currency, the secondary currency shown beside it,
# and the local currency the breakdown's local amounts are stated in.
BASE_CURRENCY = "AUD"
SECONDARY_CURRENCY = "USD"
LOCAL_CURRENCY = "NZD"

# Container value given to a listed job whose listing names no container.
NO_CONTAINER = "(no container listed)"

# Key shapes: a billing-report listing key starts with 1-3 letters and a digit;
# a breakdown listing key is exactly one letter and six or more digits.
LOOSE_JOB_PATTERN = r"^[A-Za-z]{1,3}[0-9]"
STRICT_JOB_PATTERN = r"^[A-Za-z][0-9]{6,}$"

# Cell text that marks the header row of a billing-report listing sheet.
LISTING_HEADER_KEY = "Shipment"

# Column names of which at least three mark the header row of a breakdown sheet.
BREAKDOWN_MARKERS = (
    "Container #",
    "No. of Cont.",
    "INCO",
    "Origin",
    "Dest.",
    "Pack Mode",
    "Consignor Name",
)
BREAKDOWN_MIN_MARKERS = 3

# Billing-report listing sheets keep sheet columns B to V (0-based cells 1..21).
LISTING_FIRST_CELL = 1
LISTING_LAST_CELL = 21

# Billing-report listing: sheet header -> column name.
LISTING_COLUMNS = {
    "Shipment": "shipment_job",
    "Consignor Name": "supplier_name",
    "Order Ref": "order_reference",
    "INCO": "incoterms",
    "Pack Mode": "mode",
    "Origin": "loading_port",
    "Dest.": "destination_port",
    "Carrier Booking Reference": "booking_ref",
    "Vessel": "vessel_voyage",
    "No. of Cont.": "container_count",
    "Container #": "containers",
    "ETD": "etd",
    "ETA": "eta",
    "ATD": "atd",
    "ATA": "ata",
}

# Container-breakdown listing: sheet header -> column name (the job column is
# found from its values, not its name).
BREAKDOWN_COLUMNS = {
    "Container #": "container_list",
    "Consignor Name": "consignor",
    "Origin": "origin",
    "Dest.": "destination",
    "Final Discharge Port": "discharge_port",
    "Depart Vessel": "vessel",
    "Shipping Line": "shipping_line",
    "Pack Mode": "mode",
    "INCO": "incoterms",
    "Load ETD": "etd",
    "Final Discharge Port ETA": "eta",
    "Final Discharge Port ATA": "ata",
    "No. of Cont.": "container_count",
    "TEU": "teu",
    "Weight": "weight",
    "Entry Ref": "entry_ref",
    "Order Ref": "order_reference",
}

# Billing export: header -> column name, in the export's usual order.
BILLING_COLUMNS = {
    "Job": "job",
    "Charges": "charge_code",
    "Description": "description",
    "Currency": "currency",
    "Amount": "amount",
    "Tax": "tax",
    "Total": "total",
    "Local Amount": "local_amount",
    "Local Total": "local_total",
    "Exchange Rate": "exchange_rate",
    "Tax Date": "tax_date",
}
BILLING_KEY_HEADER = "Job"

# Headers the container breakdown cannot run without, in reporting order.
BREAKDOWN_REQUIRED_HEADERS = ("Charges", "Job", "Local Amount")

MONEY_COLUMNS = ("amount", "tax", "total", "local_amount", "local_total")

# The ten shipment context columns copied onto every allocated row.
CONTEXT_COLUMNS = (
    "consignor",
    "origin",
    "destination",
    "discharge_port",
    "vessel",
    "shipping_line",
    "mode",
    "incoterms",
    "etd",
    "eta",
)

# A worksheet holds 1,048,576 rows; one is the header.
SHEET_MAX_DATA_ROWS = 1_048_575
SHEET_NAME_MAX = 31
