"""Sender roles and simple per-message predicates.

Roles are two independent substring tests on ``senderAppType``: a sender can
be a courier, a customer, both or neither. Matching is case-sensitive and a
null sender has no role.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatledger.schema import COURIER_MARK, CUSTOMER_MARK


def is_courier(sender: Column | str = "senderAppType") -> Column:
    c = F.col(sender) if isinstance(sender, str) else sender
    return F.coalesce(c.contains(COURIER_MARK), F.lit(False))


def is_customer(sender: Column | str = "senderAppType") -> Column:
    c = F.col(sender) if isinstance(sender, str) else sender
    return F.coalesce(c.contains(CUSTOMER_MARK), F.lit(False))


def courier_only(sender: Column | str = "senderAppType") -> Column:
    return is_courier(sender) & ~is_customer(sender)


def customer_only(sender: Column | str = "senderAppType") -> Column:
    return is_customer(sender) & ~is_courier(sender)


def opens_chat(
    flag: Column | str = "chatStartedByMessage", sender: Column | str = "senderAppType"
) -> Column:
    """A message flagged as the chat opener whose sender has a known role."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(f, F.lit(False)) & (is_courier(sender) | is_customer(sender))


def opener_label(opener_sender: Column) -> Column:
    """'Customer' / 'Courier' from the chosen opener's sender, else 'Unknown'."""
    return (
        F.when(opener_sender.contains(CUSTOMER_MARK), F.lit("Customer"))
        .when(opener_sender.isNotNull(), F.lit("Courier"))
        .otherwise(F.lit("Unknown"))
    )


def sides(sender: Column | str = "senderAppType") -> Column:
    """Array of the sides a message counts under: Courier, Customer or Unknown."""
    courier = is_courier(sender)
    customer = is_customer(sender)
    return F.when(
        courier | customer,
        F.filter(
            F.array(
                F.when(courier, F.lit("Courier")), F.when(customer, F.lit("Customer"))
            ),
            lambda x: x.isNotNull(),
        ),
    ).otherwise(F.array(F.lit("Unknown")))
