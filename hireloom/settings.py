"""Run configuration: tenant, reporting date and business rules."""

from dataclasses import dataclass
from datetime import date
from enum import Enum


class JobStatusRule(Enum):
    """Rule for deriving a requisition's reported status from its manually maintained status."""

    ANY_APPLICATION = "any_application"
    ACCEPTED_OFFER = "accepted_offer"
    MANUAL = "manual"


@dataclass(frozen=True)
class MartRules:
    """Business rules that are configurable per mart.

    Attributes:
        drop_anonymized: Exclude applications whose personal fields were erased.
        job_status: What closes a job that is not pending, open or on hold: any application to it,
            or only an accepted offer. `MANUAL` reports the manually maintained status unchanged.
        screen_pending_repeats_screen: Use a phone screen's completion date as its pending date.
        redeployment_is_replacement: Report a redeployment as a replacement.
        missing_hold_as_zero: Treat a missing hold as zero days, so the net age is not null.
        one_seat_per_application: An offer fills one seat, instead of one per history row.
        max_seats: Maximum number of seats per job in the inventory; `None` means no limit.
    """

    drop_anonymized: bool = True
    job_status: JobStatusRule = JobStatusRule.ANY_APPLICATION
    screen_pending_repeats_screen: bool = False
    redeployment_is_replacement: bool = False
    missing_hold_as_zero: bool = False
    one_seat_per_application: bool = False
    max_seats: int | None = 1000


CURRENT_RULES = MartRules()
EARLIER_RULES = MartRules(
    drop_anonymized=False,
    job_status=JobStatusRule.MANUAL,
    screen_pending_repeats_screen=True,
)


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    Attributes:
        tenant: Added to staged rows and hashed into every key, so it is case-sensitive.
        as_of: The reporting date. Jobs never use the system date, so reruns are deterministic.
        rules: The business rules to apply.
    """

    tenant: str
    as_of: date
    rules: MartRules = CURRENT_RULES


# Named query defaults for the existing typed tables and the newer raw extract, respectively.
STORED_EXTRACT = Settings(tenant="Acme", as_of=date(2024, 12, 31))
NEW_EXTRACT = Settings(tenant="Acme", as_of=date(2025, 9, 30))
