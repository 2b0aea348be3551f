"""Marketplace order statuses and the status groups used by reports."""

DELIVERED = "delivered"

# All valid order statuses, in lifecycle order.
ACCEPTED = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# Orders that were paid for and not canceled.
PURCHASED = ("approved", "invoiced", "processing", "shipped", "delivered")

# Orders that the seller has shipped.
SHIPPED = ("shipped", "delivered")

# Orders that will not be fulfilled.
CANCELED_OR_UNAVAILABLE = ("canceled", "unavailable")

# Open orders awaiting delivery.
PENDING = ("created", "approved", "invoiced", "processing", "shipped")
