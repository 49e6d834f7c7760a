"""Input table schemas. All columns are nullable."""

TOUCH_EXPORT = (
    "uid string, time timestamp, interaction string, channel string, conversion int"
)
TOUCH_EXPORT_TEXT = (
    "uid string, time string, interaction string, channel string, conversion string"
)
TOUCHES = f"{TOUCH_EXPORT}, campaign_id string"
TOUCH_BATCHES = f"batch_no int, {TOUCHES}"
TOUCH_LINES_SCHEMA = "line_id bigint, file_name string, line string"
AD_SPEND_SCHEMA = (
    "campaign_id string, total_spend_in_dollars double, channel_spend map<string, double>, "
    "campaign_start_date timestamp"
)
VISITORS_SCHEMA = "uid string, market string, device string, updated_at timestamp"
PURCHASES_SCHEMA = (
    "purchase_id bigint, uid string, purchased_at timestamp, revenue_in_dollars double"
)

TOUCH_COLUMNS = ("uid", "time", "interaction", "channel", "conversion", "campaign_id")

DATASET_SCHEMAS = {
    "touches": TOUCHES,
    "touch_batches": TOUCH_BATCHES,
    "touch_lines": TOUCH_LINES_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
    "visitors": VISITORS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
}
