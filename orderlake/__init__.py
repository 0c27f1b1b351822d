"""orderlake: Spark jobs for multi-channel e-commerce order data.

Captured back-office pages and order API bodies are extracted, normalised and
merged into three keyed tables (customers, orders, order_items) with tenant
checks; dashboard views and reports are computed over those tables.
"""

__all__ = ["session", "schemas"]
