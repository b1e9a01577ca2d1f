"""Default reference data, used when a data directory has no city lookup table or column notes."""

from ordermill import schema

# Major cities used to infer a country, keyed by two-letter country code.
CITIES = {
    "US": ("New York", "Los Angeles", "Chicago", "Houston"),
    "GB": ("London", "Manchester", "Birmingham"),
    "DE": ("Berlin", "Munich", "Hamburg"),
    "FR": ("Paris", "Lyon"),
    "ES": ("Madrid", "Barcelona"),
    "IT": ("Rome", "Milan"),
    "NL": ("Amsterdam", "Rotterdam"),
    "AU": ("Sydney", "Melbourne"),
    "CA": ("Toronto", "Vancouver"),
}

# Column descriptions for the two published tables. The None key holds the table description.
DESCRIPTIONS = {
    schema.ORDER_TABLE: {
        None: "Clean order lines, one per order id. Multiply amounts by the rate before adding.",
        schema.DATE: "Day of the order; null if the feed gave no real day.",
        schema.USER: "Id of the customer; joins to master_customer.",
        schema.CITY: "Billing city, with each word capitalised.",
        schema.COUNTRY: "Two-letter billing country; gaps are filled by customer, then by city.",
        schema.ORDER: "Id of this order line; the key of the table.",
        schema.PARENT_ORDER: "Id of the checkout, shared by lines that were bought together.",
        schema.PLATFORM: "app, web or touch; null if the feed named none of them.",
        schema.FX_RATE: "US dollars per unit of the local currency.",
        schema.LIST_PRICE: "Price before the discount, in local currency.",
        schema.DISCOUNT: "Amount taken off the list price, in local currency.",
        schema.GROSS: "Amount paid, in local currency; negative on a refund.",
        schema.MARGIN: "Amount paid less direct costs, in local currency; negative on a refund.",
        schema.VFM: "Part of the margin that comes from the merchant's side, in local currency.",
        schema.PROMO: "Promo code that was applied; null if there was none.",
        schema.STATUS: "Latest state of the voucher: redeemed, unredeemed, refunded or expired.",
        schema.SOURCE: "Feed, export or load that delivered the line.",
    },
    schema.CUSTOMER_TABLE: {
        None: "One row per customer, from all their order lines. Money is in US dollars.",
        schema.USER: "Id of the customer; the key of the table.",
        schema.CITY: "City on the latest line that names one.",
        schema.COUNTRY: "Country on the latest line that names one.",
        "primary_platform": "Platform with the most lines; a missing platform can win.",
        "first_order_date": "Earliest order day, refunds included.",
        "cohort_month": "First day of the month of the first order.",
        "last_order_date": "Latest order day, refunds included.",
        "days_since_last_order": "Days from the latest order to the table's as-of date.",
        "total_orders": "Order lines of any status.",
        "total_sessions": "Different checkouts.",
        "first_platform": "Platform of the earliest line.",
        "is_multi_platform": "Whether the lines name more than one platform.",
        "gross_bookings_usd": "Total paid, less refunds.",
        "margin_1_usd": "Total margin, less refunds.",
        "vfm_usd": "Total merchant-side margin, less refunds.",
        "avg_order_value_usd": "Mean amount paid per line that was not refunded.",
        "promo_usage_rate": "Share of the lines not refunded that used a promo code, from 0 to 1.",
        "total_refunds": "Refunded lines.",
        "refund_rate": "Share of all lines that were refunded, from 0 to 1.",
        "total_reactivations": "Returns after more than 365 days without an order.",
        "is_active_last_12m": "Whether the latest order is at most 365 days old.",
        "customer_segment": "The first that applies of churned, new, reactivated and regular.",
    },
}
