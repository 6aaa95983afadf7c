"""Build input tables for tests. All names, addresses and numbers are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hireloom.mart.vocabulary import MILESTONES, PERSONAL_COLUMNS
from hireloom.reports.funnel import TRANSITION_FLAGS
from hireloom.staging.extracts import ALL_EXTRACTS, APPLICANTS, JOBS, OFFERS
from hireloom.staging.types import ColumnType

ARROW_TYPES = {
    ColumnType.VARCHAR: pa.string(),
    ColumnType.NUMBER: pa.int64(),
    ColumnType.DATE: pa.date32(),
    ColumnType.TIMESTAMP_TYPE2: pa.timestamp("us"),
}
TENANT_FIELD = ("global_nickname", pa.string())
SCHEMAS = {
    "applicants_typed": [
        *((c.name, ARROW_TYPES[c.type]) for c in APPLICANTS),
        TENANT_FIELD,
    ],
    "jobs_typed": [*((c.name, ARROW_TYPES[c.type]) for c in JOBS), TENANT_FIELD],
    "dim_customer": [("customer_key", pa.binary()), TENANT_FIELD],
    **{
        name: [(c.name, pa.string()) for c in extract]
        for name, extract in ALL_EXTRACTS.items()
    },
}

ANONYMIZED_VALUES = dict.fromkeys(PERSONAL_COLUMNS, "[Anonymized]")
ACTIVE_STATUSES = [*MILESTONES.values(), "Hired"]
TERMINAL_STATUSES = {
    "Not Selected": "Rejected",
    "Withdrew": "Withdrawn",
    "Offer Rescinded": "Rescinded",
}


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def at_noon(offset: int) -> datetime:
    """Return the timestamp for noon on `day(offset)`."""
    return datetime(2024, 1, 1, 12) + timedelta(days=offset)


def event(
    application_id: int | None, status: str = "Under Recruiter Review", **values
) -> dict:
    """Build an application history row, defaulting to job 1 and a candidate per application."""
    return {
        "application_id": application_id,
        "candidate_id": application_id,
        "job_req_id": 1,
        "application_date": day(0),
        "created_date": day(0),
        "application_status": status,
        "application_current_status": status,
        "global_nickname": "Acme",
        **values,
    }


def job(job_req_id: int | None, **values) -> dict:
    """Build a row for one version of a job requisition."""
    return {"job_req_id": job_req_id, "global_nickname": "Acme", **values}


def alignment_row(
    status: str | None, rank: object, step: str | None = "Live", **values
) -> dict:
    """Build a row of the application status alignment sheet."""
    return {
        "ats_application_status": status,
        "application_status_name": status,
        "application_status_rank": None if rank is None else str(rank),
        "application_step_name": step,
        **values,
    }


ALIGNMENT = [
    *(
        alignment_row(status, rank)
        for rank, status in enumerate(ACTIVE_STATUSES, start=1)
    ),
    *(
        alignment_row(status, 20, step, application_disposition_type="Ended")
        for status, step in TERMINAL_STATUSES.items()
    ),
]


def stringify_rows(rows: list[dict]) -> list[dict]:
    """Convert row values to strings, as in a raw extract, omitting nulls."""
    return [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in rows
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`; omitted columns are null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of input table `name`."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


# Keep cardinality low so that ties, duplicates and conflicts are common.
STATUSES = [
    *ACTIVE_STATUSES,
    *TERMINAL_STATUSES,
    "Talent Pool",
    "hired",
    "Offer Accepted ",
    "Parked",
]
DAYS = [
    day(offset)
    for offset in (-400, -365, -1, 0, 1, 14, 15, 30, 59, 120, 200, 340, 365, 370)
]
VALUES = {
    "application_id": [*range(1, 160), 2**40],
    "candidate_id": [*range(1, 70), 2**41],
    "job_req_id": [*range(1, 30), *[7] * 15],
    "application_status": STATUSES + ["Interview Completed", "Offer Accepted"] * 3,
    "application_current_status": STATUSES,
    "hired_on": DAYS + [None] * 40,
    "first_name": ["Ana", "ana ", "Émil", "", "Bo"],
    "last_name": ["Lund", "Lunde", "LUND", "Lünd", "anonymized", "Öz"],
    "if_employee_referral_provide_name": [
        "Ana Lund",
        "Bo Lunde",
        "Émil Öz",
        "Ana Öz",
        "x" * 250,
    ],
    "email_address": [
        *(f"p{n}@mail.example" for n in range(500)),
        " P1@MAIL.EXAMPLE",
        "n/a",
    ],
    "mobile_phone": [
        *(f"(999) 000-{n:04}" for n in range(500)),
        "9990000001",
        "000-000-0000",
    ],
    "is_internal": ["Yes", "No", "yes"],
    "disability_status": ["Yes", "No", "Unsure"],
    "job_req_status_manual_update": [
        "Pending Approval",
        "Approved",
        "Open",
        "On Hold",
        "Filled",
    ],
    "requisition_type": ["Evergreen", "Child of Evergreen", "Standard"],
    "headcount_type": [
        "New Addition",
        "Replacement Addition",
        "A Replacement",
        "Redeployment",
    ],
    "flsa_status_us_only": ["Exempt", "No FLSA Required"],
    "state_province_other": ["US-A", "CA-B", "us-a", "DE-C"],
    "job_title": [
        "Welder",
        "welder ",
        "Wélder",
        "Tax Clerk",
        "Tax Clerks",
        "Zookeeper",
    ],
    "number_of_openings": [-2, 0, 1, 2, 3, 40, 1500],
}
TEXTS = ["a", "B", "é", "😀", "～", ""]
# Synthetic mix of valid and deliberately malformed values.
OFFER_TEXTS = [
    *(
        "7",
        "-1.5",
        "+007",
        "1.",
        "1,500",
        "NaN",
        "1e3",
        "9" * 19,
        "٣",
        "5\n",
        "TRUE",
        "off",
        "",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-02-29T23:59:59",
        "3/7/2024",
        "2/30/2024",
        " 2024-04-15",
        "2024",
    ),
    *(
        "3/7/2024 9:05",
        "3/7/2024 25:10",
        "3/7/2024 12:05:09 am",
        "3/7/2024 13:05:09 PM",
    ),
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random input tables with nulls, duplicate rows and duplicate keys."""
    rng = Random(seed)

    def sample_value(name: str, column_type: ColumnType = ColumnType.VARCHAR) -> object:
        if rng.random() < 0.08:
            return None
        if name in VALUES:
            return rng.choice(VALUES[name])
        if column_type is ColumnType.TIMESTAMP_TYPE2:
            return datetime(
                *rng.choice(DAYS).timetuple()[:3], rng.choice([0, 12, 23]), 59
            )
        values_by_type = {
            ColumnType.NUMBER: [1, 2],
            ColumnType.DATE: DAYS,
            ColumnType.VARCHAR: TEXTS,
        }
        return rng.choice(values_by_type[column_type])

    def generate_versions(
        extract, record_count: int, varying_columns: set[str]
    ) -> list[dict]:
        """Generate versions of each random base record, differing mainly in `varying_columns`."""
        rows = []
        for _ in range(record_count):
            base_row = {
                name: sample_value(name, column_type)
                for _, name, column_type in extract
            }
            for _ in range(rng.randint(1, 7)):
                overrides = {
                    name: sample_value(name, column_type)
                    for _, name, column_type in extract
                    if rng.random() < (0.8 if name in varying_columns else 0.04)
                }
                rows += [
                    {**base_row, **overrides, "global_nickname": "Acme"}
                ] * rng.choice([1, 1, 2])
        return rows

    def to_raw_value(value: object) -> str | None:
        if isinstance(value, datetime):
            return value.strftime(
                rng.choice(["%m/%d/%Y %I:%M:%S %p", "%Y-%m-%d %H:%M:%S"])
            )
        if isinstance(value, date):
            return rng.choice(
                [value.isoformat(), f"{value.month}/{value.day}/{value.year}"]
            )
        return None if value is None else str(value)

    def to_raw_rows(rows: list[dict]) -> list[dict]:
        return [
            {name: to_raw_value(value) for name, value in row.items()} for row in rows
        ]

    def generate_lookup_rows(name: str, row_count: int) -> list[dict]:
        return [
            {c.name: sample_value(c.name) for c in ALL_EXTRACTS[name]}
            for _ in range(row_count)
        ]

    events = generate_versions(APPLICANTS, 190, {"application_status", "created_date"})
    jobs = generate_versions(JOBS, 45, {"approved_date"})
    extra_statuses = [
        alignment_row("Under HM Review", 12, "Other"),
        alignment_row(
            "Under HM Review", 12, None, application_status_name="Offer Accepted"
        ),
        alignment_row("Not Selected", 3),
        alignment_row("Parked", None),
        alignment_row(None, 5),
    ]
    alignment = [
        {
            **row,
            **{
                flag: rng.choice(["Yes", "Yes", "No", None])
                for flag in TRANSITION_FLAGS
            },
        }
        for row in ALIGNMENT + rng.sample(ALIGNMENT, 4) + extra_statuses
    ]
    return {
        "applicants_typed": events,
        "jobs_typed": jobs,
        "applicants_untyped": to_raw_rows(
            events[:60]
            + generate_versions(APPLICANTS, 12, {"application_status", "created_date"})
        ),
        "jobs_untyped": to_raw_rows(
            jobs[:20] + generate_versions(JOBS, 6, {"approved_date"})
        ),
        "offers_untyped": [
            {column.name: rng.choice([*OFFER_TEXTS, None]) for column in OFFERS}
            for _ in range(80)
        ]
        + [{}, {"offer_id": "1"}],
        "application_status_alignment_untyped": alignment,
        "country_untyped": generate_lookup_rows("country_untyped", 6),
        "state_untyped": generate_lookup_rows("state_untyped", 5),
        "source_segmentation_untyped": generate_lookup_rows(
            "source_segmentation_untyped", 6
        ),
        "job_segmentation_untyped": generate_lookup_rows("job_segmentation_untyped", 4),
        "recruiters_untyped": [
            {
                "recruiter_name": " ".join(rng.choices(TEXTS, k=2)),
                "recruitment_team": sample_value(""),
            }
            for _ in range(30)
        ],
        "dim_customer": [
            {"customer_key": bytes([number] * 16), "global_nickname": name}
            for number, name in enumerate(["Acme", "Acme", "ACME", "Other"], start=127)
        ],
    }
