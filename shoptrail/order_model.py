"""The five order lifecycle stages and the order event schema."""

from typing import NamedTuple


class Stage(NamedTuple):
    """An order lifecycle stage, with its event name, status and column names."""

    name: str
    event_name: str
    status: str

    @property
    def json_field(self) -> str:
        """Name of the stage's date field in a JSON payload."""
        return f"{self.name}Date"

    @property
    def date_column(self) -> str:
        """Name of the stage's date column in an events table."""
        return f"{self.name}_date"

    @property
    def time_column(self) -> str:
        """Name of the column in an orders table that records when the stage was reached."""
        return f"{self.name}_at"


CREATED = Stage("created", "OrderCreated", "CREATED")
VALIDATED = Stage("validated", "OrderValidated", "VALIDATED")
APPROVED = Stage("approved", "OrderApproved", "APPROVED")
SHIPPED = Stage("shipped", "OrderShipped", "SHIPPED")
COMPLETED = Stage("completed", "OrderCompleted", "COMPLETED")
STAGES = (CREATED, VALIDATED, APPROVED, SHIPPED, COMPLETED)
EVENT_NAMES = [stage.event_name for stage in STAGES]
DATE_COLUMNS = [stage.date_column for stage in STAGES]


class StageTransition(NamedTuple):
    """A named transition from a start stage to an end stage."""

    name: str
    start: Stage
    end: Stage


VALIDATION = StageTransition("validation", CREATED, VALIDATED)
APPROVAL = StageTransition("approval", VALIDATED, APPROVED)
SHIPPING = StageTransition("shipping", APPROVED, SHIPPED)
DELIVERY = StageTransition("delivery", SHIPPED, COMPLETED)
TOTAL = StageTransition("total", CREATED, COMPLETED)
TRANSITIONS = (VALIDATION, APPROVAL, SHIPPING, DELIVERY, TOTAL)

CATEGORIES = ("COMPUTERS", "LAPTOPS", "ACCESSORIES", "PERIPHERALS", "SOFTWARE")

# Table column -> JSON payload field, in table column order.
JSON_FIELDS = {
    "event_id": "id",
    "event_name": "eventName",
    "status": "status",
    "order_id": "orderId",
    "customer_id": "customerId",
    "order_items": "items",
    **{stage.date_column: stage.json_field for stage in STAGES},
}
REQUIRED_COLUMNS = ("event_id", "event_name", "status", "order_id")
JSON_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

ITEM_TYPE = "struct<id: string, description: string, quantity: int, price: double, category: string>"
ARCHIVE_SCHEMA = f"""
    event_id string, event_name string, status string, order_id string, customer_id string,
    order_items array<{ITEM_TYPE}>, created_date timestamp, validated_date timestamp,
    approved_date timestamp, shipped_date timestamp, completed_date timestamp, logged_at timestamp
"""
