"""Generate small raw tables with a high proportion of edge-case values.

All data is synthetic, including the deliberately corrupted text. Low-cardinality donors, dates and amounts make
ties common. Records change donor or client between versions, and timestamps fall exactly on watermarks and month closes.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import parse_ts, make_client_config

CONFIG = [
    make_client_config(
        "acorn",
        first_month=7,
        repair_codes=True,
        source_code_processing=True,
        level_bounds=[100, None, 10, 10, 25, -20],
        file_health_columns=[
            "Region",
            None,
            "Region",
            "calcDate",
            "CalcDate",
            " DonorType",
            "JoinFiscalYear",
        ],
    ),
    make_client_config(
        "birch",
        first_month=13,
        force_publish=True,
        level_bounds=[],
        file_health_columns=[],
    ),
    make_client_config(
        "o'cedar",
        first_month=0,
        load_mode="Incremental",
        source_code_processing=True,
        level_bounds=[5],
    ),
    make_client_config(
        "dormant",
        first_month=12,
        source_code_processing=True,
        file_health_columns=["EndofRptPeriod"],
    ),
]
CLIENTS = ["acorn", "acorn", "acorn", "birch", "o'cedar", "Acorn"]
NULL_LIKE_VALUES = [None, "nan", "None", "", "NONE", "<NA>", " "]
CAMPAIGNS = [
    "DM0001A",
    "DM0002R",
    "SO0003W",
    "CRD0004",
    "CR0005T",
    "dm0006l",
    "DM0007L",
    "D",
    "EM😀008Q",
]
PACKAGES = ["PKG1", "PKG2", "LAND", "pkg1"]
SEGMENTS = ["A01", "A02", "B01", "XXX"]
MALFORMED_CODES = [
    "DM0001A",
    "DM0001APKG1nan",
    "nnanan",
    "DMFinance",
    "DM0002RPKG1A01.00",
    "DM0001APKG1A01.0\n",
    "x" * 130,
]
CAMPAIGN_NAMES = [
    "Spring Appeal",
    " Spring Appeal",
    "Winter-",
    "Winter--",
    "～ Gala",
    "😀 Gala",
    "Line\nbreak-\n",
]
DONORS = [
    "7",
    "7.0",
    "7.00",
    "7.0\n",
    "nan.0",
    ".0",
    " 12 ",
    "\t+13",
    "99999999999999999999",
    "～",
    "😀",
    "１２",
]
MAIL_DATES = [
    *(
        "2021-06-30",
        "07/01/2021",
        " 2022-01-15 ",
        "2022-11-06T10:00:00",
        "02/29/2020 09:30 AM",
        "2018-11-04",
    ),
    *(
        "2021-02-30",
        "13/01/2021",
        "2021-6-3",
        "6/3/2021",
        "1900-06-30",
        "1900-07-01",
        "1899-12-30",
        "TBD",
        "44561",
    ),
]
NUMBERS = [
    "2021",
    "2021.0",
    " 12.505 ",
    "-0.5",
    "+7",
    "-12.345",
    "1,250",
    "$900.00",
    "1e3",
    "5.",
    ".5",
    "1" * 16,
    "0",
]
WATERMARK = "2023-03-11 00:00:00"
TIMESTAMPS = [
    None,
    WATERMARK,
    "2021-08-11",
    "2021-08-10 23:59:59.999999",
    "2022-05-05",
    "2023-12-31",
    "2024-01-01",
]
HEADERS = [
    "GiftID",
    "Gift_ID",
    " Budg_FYQtr ",
    "a - b",
    "Gift#",
    "ÜberWert",
    "Ask $ (Low)",
    "Line\nBreak_\n",
    "A·b\\c",
]
TYPES = [
    None,
    "StringType",
    "LongType",
    "TIMESTAMP_LTZ",
    "TimestampType",
    "Money",
    "longtype",
]
EXPORT_TIMESTAMPS = [
    *(
        "2024-01-05",
        "1/5/2024",
        " 01/05/2024 14:30:00",
        "2024-01-05T14:30:00.25",
        "2018-11-04 00:30:00",
        "1/1/1970",
    ),
    *(
        "2021-02-30",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05T01:02:03.1234567",
        "1/5/2024\n",
    ),
]
EXPORT_NUMBERS = [
    "25",
    "12.5",
    " 1,250.00",
    "-$40.00",
    "1,250",
    "$-4",
    "12,50",
    "1.005",
    "5k",
    "0" * 17,
    "９",
]
# Candidate cell values for each header in the gift and mail-plan files.
GIFT_CELLS = {
    **dict.fromkeys(
        ["GiftID", "Gift_ID"],
        [*map(str, range(90)), *(f"_{line}" for line in range(0, 600, 9)), "nan"],
    ),
    **dict.fromkeys(["DonorID", "Account #"], [*map(str, range(20)), "7.0"]),
    **dict.fromkeys(
        ["Gift Date", "_update_ts"], EXPORT_TIMESTAMPS[:5] * 3 + EXPORT_TIMESTAMPS
    ),
    **dict.fromkeys(
        ["Gift Amount ($)", "Amt"], EXPORT_NUMBERS[:4] * 3 + EXPORT_NUMBERS
    ),
    **dict.fromkeys(
        ["GiftType", "ACORN_GiftType", "Fund", "Ledger", None],
        ["Cash", "Test", "General"],
    ),
    "State": ["QR", "qr", "JF"],
    "Donor Type": ["Individual", "Company"],
}
PLAN_CELLS = {
    **dict.fromkeys(
        ["Source Code", "Source_Code", "SourceCodeAlt", "CampaignCode", "Mail House"],
        CAMPAIGNS,
    ),
    **dict.fromkeys(
        ["FY_SC", "FY Month SC", "FYQuarterSC", "acorn_FY_SC"], [" 07", "FY24 ", "Q3"]
    ),
    "Mail Date": MAIL_DATES,
    "Quantity": EXPORT_NUMBERS,
}
RENAMES = [
    *(
        ("amt", "amount"),
        ("amount", "gift_amount"),
        ("account_nmb", "donor_id"),
        ("_update_ts", "update_ts"),
    ),
    *(
        ("ledger", "fund"),
        ("state", "state"),
        ("fund", None),
        (None, "fund"),
        ("mail_house", "printer"),
    ),
]


def generate_messy_tables(seed: int, num_records: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _RowGenerator(seed)
    watermarks = [
        ("acorn", WATERMARK, WATERMARK),
        ("birch", "2022-05-05", None),
        ("o'cedar", None, WATERMARK),
        ("gone", WATERMARK, WATERMARK),
    ]
    stages = [("gift", "dbo_gift"), ("gift", "curated_gift"), ("donor", "dbo_donor")]
    return {
        "client_config": CONFIG,
        "gift_bronze": generator.gifts(num_records),
        "sourcecode_bronze": [
            generator.drop(key) for key in generator.sample(range(1000), 160)
        ],
        "budget_bronze": [generator.budget_line() for _ in range(60)] * 2,
        "response_curve_bronze": [generator.curve_point() for _ in range(60)] * 2,
        "delete_lookup": [
            generator.delete(num_records) for _ in range(num_records // 3)
        ],
        "gift_rules": [
            generator.rule(rule_id) for rule_id in generator.sample(range(100), 30)
        ],
        "load_watermarks": [
            {
                "client": client,
                "entity": entity,
                "load_stage": stage,
                "watermark_ts": parse_ts(watermark_ts),
                "delete_ts": parse_ts(delete_ts),
            }
            for client, watermark_ts, delete_ts in watermarks
            for entity, stage in stages
        ],
        "export_headers": generator.headers(),
        "qa_log": [generator.check_result() for _ in range(40)] * 2,
        "state_regions": [{"state": "QR", "region_name": "Coast"}, {"state": "JF"}],
        **generator.exports(),
    }


class _RowGenerator(random.Random):
    def mostly(self, common_values, edge_cases=NULL_LIKE_VALUES, share: float = 0.75):
        return self.choice(common_values if self.random() < share else edge_cases)

    def code(self) -> str | None:
        full_code = (
            self.choice(CAMPAIGNS) + self.choice(PACKAGES) + self.choice(SEGMENTS)
        )
        return self.mostly(
            [full_code],
            [
                *NULL_LIKE_VALUES,
                *MALFORMED_CODES,
                f"{full_code} ",
                full_code.upper(),
                "BUDGET_SC1",
            ],
            0.6,
        )

    def gift_date(self) -> datetime | None:
        day = datetime(2021, 6, 28) + timedelta(
            days=self.randrange(12) * 91 + self.randrange(6)
        )
        edge_cases = [
            None,
            "1970-01-01",
            "1970-01-01 23:59:59",
            "1969-12-31 23:59:59",
            "1970-01-02",
            "2018-11-04 00:30",
        ]
        return self.mostly(
            [day, day, day + timedelta(hours=23)],
            [parse_ts(text) for text in edge_cases],
            0.9,
        )

    def version(self, key: int, client: str, update_ts: str | None) -> dict:
        amount = self.mostly(
            ["10", "25", "25", "100.50"],
            [None, "0", "-25", "-10", "10000", "9999.99", "0.01"],
            0.7,
        )
        return {
            "gift_bronze_sk": key,
            "client": client,
            "gift_id": self.mostly(
                [str(self.randrange(1500))], [*NULL_LIKE_VALUES, f"_{key - 1}"]
            ),
            "gift_id_alt": self.mostly([str(self.randrange(1500))], share=0.4),
            "donor_id": self.mostly(
                [str(key // 9), str(key // 9 + key % 2), "1000"],
                [*NULL_LIKE_VALUES, *DONORS],
                0.85,
            ),
            "gift_date": self.gift_date(),
            "gift_amount": amount and Decimal(amount),
            "source_code": self.code(),
            "campaign_code": self.mostly(CAMPAIGNS, [*NULL_LIKE_VALUES, " DM0001A"]),
            "campaign_name": self.mostly(
                CAMPAIGN_NAMES, [*NULL_LIKE_VALUES, None, None], 0.5
            ),
            "package_id": self.mostly(PACKAGES),
            "list_code": self.mostly(
                ["4100", "4100.0", "4100.00", "4100.0.0", "nan.0"]
            ),
            "gift_type": self.mostly(["Cash", "Card", "Test", "test"]),
            "gift_channel": self.mostly(["Mail", "Web"]),
            "is_recurring": self.choice([True, False, None]),
            "donor_type": (
                self.mostly(["Individual", "Company"])
                if client == "acorn"
                else self.choice(NULL_LIKE_VALUES[:4])
            ),
            "state": self.mostly(["QR", "qr", "JF"]),
            "zip_code": self.mostly(
                ["00501", "17.0", "12345-6789", "2147483648", " -5\n", "\x0112"]
            ),
            "gift_note": self.mostly(["thanks\n😀", "long " * 500], share=0.1),
            "data_processed_at": parse_ts(
                self.choice([None, "2024-02-03 04:05:06.789"])
            ),
            "update_ts": parse_ts(update_ts),
        }

    def gifts(self, num_records: int) -> list[dict]:
        versions = []
        for key in range(-3, num_records):
            client = self.choice(CLIENTS)
            for update_ts in self.sample(TIMESTAMPS, self.choice([1, 1, 1, 2, 3])):
                versions += [
                    self.version(key, self.mostly([client], CLIENTS, 0.9), update_ts)
                ] * self.choice([1, 1, 1, 3])
        return self.sample(versions, len(versions))

    def drop(self, key: int) -> dict:
        client = self.choice(CLIENTS)
        processed_timestamps = (
            [None, "2018-11-04 00:30:01.999999", "1969-12-31 23:59:59.5"]
            if client == "acorn"
            else [None]
        )
        return {
            "sourcecode_bronze_sk": key,
            "client": client,
            "source_code": self.mostly([self.code()], [None], 0.9),
            "source_code_alt": self.mostly([self.code()], [None], 0.5),
            "campaign_code": self.mostly(CAMPAIGNS),
            "campaign_code_alt": self.mostly(CAMPAIGNS),
            "package_code": self.mostly(PACKAGES),
            "rfm_code": self.mostly(SEGMENTS),
            "campaign_name": self.mostly(CAMPAIGN_NAMES, [None, None, ""], 0.6),
            "package_name": self.mostly(["Member Card", "Card-"]),
            "campaign_group": self.mostly(["Renewal", "～", "😀"]),
            "list_code": self.mostly(["4200.0", "4200.00"]),
            "quantity": self.mostly([100, 100, 2500], [None, 0, -50, 1]),
            "package_cpp": self.choice([None, Decimal("0.5125")]),
            "list_cpp": self.choice([None, Decimal("0.0750")]),
            "mail_date": self.mostly(MAIL_DATES, share=0.9),
            "data_processed_at": parse_ts(self.choice(processed_timestamps)),
        }

    def budget_line(self) -> dict:
        numeric_fields = (
            "fy",
            "fy_qtr",
            "fy_month",
            "quantity",
            "gifts",
            "revenue",
            "cost",
            "ye_gifts",
            "ye_revenue",
        )
        return {
            "client": self.choice([*CLIENTS, "dormant", "planner"]),
            "budg_type": self.mostly(
                ["Original", " Original ", "original", "Reforecast"]
            ),
            "budg_campaign_code": self.mostly(
                CAMPAIGNS, [*NULL_LIKE_VALUES, " DM0001A "]
            ),
            "budg_campaign_name": self.mostly(CAMPAIGN_NAMES),
            "budg_mail_date": self.mostly(MAIL_DATES),
            **{
                f"budg_{name}": self.mostly(NUMBERS, [*NULL_LIKE_VALUES, "12\n"])
                for name in numeric_fields
            },
        }

    def curve_point(self) -> dict:
        return {
            "client": self.choice(CLIENTS),
            "campaign_code": self.mostly(CAMPAIGNS),
            "curve_name": self.mostly(["standard"]),
            "week_number": self.choice([None, 0, 1, 4, 4, 5]),
            "expected_share": self.choice([None, 0.0, 0.25, 0.6, 1.0, 1.2]),
        }

    def delete(self, num_records: int) -> dict:
        return {
            "effective_pk": self.mostly(
                [self.randrange(num_records + 50)], [None], 0.95
            ),
            "table_name": self.mostly(
                ["gift_bronze"], [None, "GIFT_BRONZE", "donor_bronze"], 0.6
            ),
            "delete_ts": parse_ts(self.choice(TIMESTAMPS)),
        }

    def rule(self, rule_id: int) -> dict:
        return {
            "rule_id": rule_id,
            "client": self.choice(CLIENTS),
            "rule_kind": self.choice(["suppress", "white_mail", "white_mail", "other"]),
            "column_name": self.choice(
                ["gift_type", "gift_channel", "donor_type", "state"]
            ),
            "match_value": self.choice(
                [None, "Test", "Mail", "Web", "Company", "nan", "", "QR"]
            ),
            "source_code": self.choice(
                [None, f"WM0000UMAIL{rule_id:03}", f"WM0000UWEBS{rule_id:03}"]
            ),
        }

    def headers(self) -> list[dict]:
        """Generate export headers: 'acorn' only reorders columns and varies type names; other clients get random schema drift."""
        column_names = (
            "client",
            "table_name",
            "export_no",
            "column_no",
            "raw_header",
            "type_name",
        )
        stable_rows = [
            (1, 1, "When", "TIMESTAMP_LTZ"),
            (1, 2, "Id", None),
            (2, 1, "Id", "Money"),
        ]
        stable_rows += [(2, 2, "When", "TimestampType"), (3, 1, "Other", None)]
        drift_rows = (
            (
                client,
                table,
                export_no,
                column_no,
                self.choice(HEADERS),
                self.choice(TYPES),
            )
            for client in ("birch", "o'cedar")
            for table in ("gift", "sourcecode", "budget")
            for export_no in self.sample([1, 2, 3], 2)
            for column_no in range(10)
        )
        return [
            dict(zip(column_names, row))
            for row in (
                *(("acorn", "gift", *rest) for rest in stable_rows),
                *drift_rows,
            )
        ]

    def exports(self) -> dict[str, list[dict]]:
        """Generate gift exports (files 0-7) and mail-plan exports (8-15), omitting 7 and 15 from `export_files`."""
        tables = {"export_files": [], "gift_export": [], "plan_export": []}
        for file_id in range(16):
            table_name, prefix, values_by_header = [
                ("gift", "gift", GIFT_CELLS),
                ("sourcecode", "plan", PLAN_CELLS),
            ][file_id // 8]
            headers = self.sample(
                list(values_by_header), len(values_by_header) - file_id % 3
            )
            if file_id % 8 != 7:
                renames = [
                    dict(zip(("old_name", "new_name"), pair)) for pair in RENAMES
                ] + [None]
                renames = renames if file_id % 4 else None
                file_metadata = {
                    "client": self.choice(CLIENTS),
                    "table_name": table_name,
                    "headers": headers,
                }
                tables["export_files"].append(
                    {"file_id": file_id, "renames": renames, **file_metadata}
                )
            for _ in range(80):
                row = [
                    self.mostly(values_by_header[header], share=0.85)
                    for header in headers
                ]
                row = self.mostly(
                    [row], [row[:4], [*row, "spare"], headers, [], None], 0.9
                )
                for _ in range(self.choice([1, 1, 2])):
                    line_no = len(tables[f"{prefix}_export"])
                    tables[f"{prefix}_export"].append(
                        {"line_no": line_no, "file_id": file_id, "cells": row}
                    )
        return tables

    def check_result(self) -> dict:
        return {
            "client": self.choice(CLIENTS),
            "run_ts": parse_ts(self.choice(["2024-01-01", "2024-01-02"])),
            "dataset": self.choice(["Source Code", "Gift", "Donor", "Budget", "gift"]),
            "check_name": "Export complete",
            "check_level": self.choice(["warning", "error", "Error"]),
            "failed": self.choice([True, False, None]),
        }
