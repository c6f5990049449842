"""A hand-written set of rows covering bucket edges, date edges, NULLs, orphans and ties.

The observation end and as-of date is 2024-06-30. Customer 6 has no subscription
or installation; payment 9 belongs to no customer. Delays 2, 5, 7 and 8 sit on
bucket and SLA edges and customer 5's delay is NULL. April has only a failed
charge; May has a cancellation and no charge. Customers 5 and 99 tie on billed
total. Payments are deliberately not the full billing schedule.
"""

import datetime as dt
from decimal import Decimal as D

from vigilant.sources.tables import Tables, from_rows

AS_OF = dt.date(2024, 6, 30)


def d(s):
    return dt.date.fromisoformat(s) if s else None


def ts(s):
    return dt.datetime.fromisoformat(s)


CUSTOMERS = [
    (1, d("2024-01-01"), "Madrid", "25-34", "Web", 24),
    (2, d("2024-01-31"), "Andalucía", "35-44", "Phone", 36),
    (3, d("2024-02-15"), "País Vasco", "55+", "Partner", 24),
    (4, d("2024-03-01"), "Galicia", "18-24", "Referral", 24),
    (5, d("2024-06-10"), "Canarias", "45-54", "In-store", 36),
    (6, d("2024-04-01"), "Valencia", "25-34", "Web", 24),
]
SUBSCRIPTIONS = [
    (1, 1, d("2024-01-01"), D("30.00"), "active", None),
    (2, 2, d("2024-01-31"), D("40.00"), "cancelled", d("2024-03-31")),
    (3, 3, d("2024-02-15"), D("25.50"), "cancelled", d("2024-05-20")),
    (4, 4, d("2024-03-01"), D("35.00"), "active", None),
    (5, 5, d("2024-06-10"), D("45.00"), "active", None),
]
INSTALLATIONS = [
    (1, 1, d("2024-01-02"), d("2024-01-04"), 2, False, True),
    (2, 2, d("2024-02-02"), d("2024-02-10"), 8, True, False),
    (3, 3, d("2024-02-16"), d("2024-02-21"), 5, False, True),
    (4, 4, d("2024-03-04"), d("2024-03-11"), 7, False, True),
    (5, 5, d("2024-06-11"), None, None, None, None),
]
TICKETS = [
    (1, 2, d("2024-01-31"), "Sensor Issue", True, 10.0),
    (2, 2, d("2024-03-31"), "Billing", True, 20.0),
    (3, 4, d("2024-04-30"), "Connectivity", False, 30.0),
    (4, 4, d("2024-05-01"), "False Alarm", True, 5.5),
    (5, 5, d("2024-07-05"), "App/Login", True, 12.0),
]
UPSELLS = [
    (1, 1, "Indoor Camera", d("2024-02-01"), D("4.99")),
    (2, 1, "Smoke Detector", d("2024-03-15"), D("2.99")),
    (3, 3, "Premium Monitoring", d("2024-06-01"), D("7.99")),
]
PAYMENTS = [
    (1, 1, d("2024-01-01"), D("37.98"), "paid", ts("2024-01-01 10:00:00")),
    (2, 1, d("2024-01-31"), D("37.98"), "failed", ts("2024-01-31 10:00:00")),
    (3, 2, d("2024-01-31"), D("40.00"), "paid", ts("2024-01-31 11:00:00")),
    (4, 3, d("2024-02-15"), D("33.49"), "paid", ts("2024-02-15 10:00:00")),
    (5, 2, d("2024-03-01"), D("40.00"), "paid", ts("2024-03-01 10:00:00")),
    (6, 4, d("2024-03-01"), D("35.00"), "paid", ts("2024-03-01 11:00:00")),
    (7, 4, d("2024-03-31"), D("35.00"), "paid", ts("2024-03-31 10:00:00")),
    (8, 2, d("2024-03-31"), D("40.00"), "failed", ts("2024-03-31 11:00:00")),
    (9, 99, d("2024-04-10"), D("45.00"), "failed", ts("2024-04-10 10:00:00")),
    (10, 5, d("2024-06-10"), D("45.00"), "paid", ts("2024-06-10 10:00:00")),
]


def edge_tables(spark) -> Tables:
    return Tables(
        customers=from_rows(spark, "customers", CUSTOMERS),
        subscriptions=from_rows(spark, "subscriptions", SUBSCRIPTIONS),
        installations=from_rows(spark, "installations", INSTALLATIONS),
        support_tickets=from_rows(spark, "support_tickets", TICKETS),
        upsells=from_rows(spark, "upsells", UPSELLS),
        payments=from_rows(spark, "payments", PAYMENTS),
    )
