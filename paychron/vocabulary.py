"""Reference data shared by the payment systems."""

from dataclasses import dataclass

BASE_CURRENCY = "RUB"

# Supported ISO 4217 currency codes.
CURRENCIES = ("RUB", "USD", "EUR", "CNY", "GBP", "CHF", "JPY", "AED", "TRY", "KZT")

# Roubles per unit, for currencies missing from the exchange rate table.
FALLBACK_RATES = {"USD": "90", "EUR": "97", "CNY": "12.5", "GBP": "113"}

# Canonical statuses, and each registered source's codes in the same order (None: no equivalent).
STATUSES = ("PENDING", "AUTHORIZED", "COMPLETED", "FAILED", "REFUNDED", "CANCELLED")
STATUS_CODES_BY_SOURCE = {
    "ACQUIRING": ("NEW", "AUTH_OK", "SETTLED", "DECLINED", "REVERSED", "VOID"),
    "MOBILE_APP": ("processing", "authorized", "done", "failed", "refund", "cancelled"),
    "INTERNET_BANKING": (
        "INIT",
        "CONFIRMED",
        "EXECUTED",
        "ERROR",
        "REVERSED",
        "CANCELED",
    ),
    "BATCH_TRANSFER": ("QUEUED", None, "PROCESSED", "REJECTED", None, None),
}
SOURCES = tuple(STATUS_CODES_BY_SOURCE)

# Statuses that data quality checks allow in the history. Some sources send the last three unmapped.
ACCEPTED_STATUSES = (*STATUSES, "INITIATED", "PROCESSING", "REVERSED")

# Statuses visible to reporting users.
REPORTABLE_STATUSES = ("COMPLETED", "REFUNDED")

# Dead-letter error codes.
MALFORMED = "E001"
MISSING_FIELD = "E002"
UNKNOWN_CURRENCY = "E003"
UNKNOWN_SOURCE = "E004"

# Message broker topics.
RAW_TOPIC = "payments.raw"
CDC_TOPIC = "payments.cdc"
FEED_TOPIC = "payments.processed"
DEAD_LETTER_TOPIC = "payments.dlq"


@dataclass(frozen=True)
class Vocabulary:
    """The sources and currencies that pass validation."""

    sources: tuple[str, ...] = SOURCES
    currencies: tuple[str, ...] = CURRENCIES

    def extended(self, sources=(), currencies=()) -> "Vocabulary":
        return Vocabulary((*self.sources, *sources), (*self.currencies, *currencies))


DEFAULT_VOCABULARY = Vocabulary()
