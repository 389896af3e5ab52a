"""A fake document service that runs inside Spark tasks and logs every request."""

import json
import uuid
from collections.abc import Sequence
from pathlib import Path
from random import Random

from fieldgauge.sources.tables import Tables
from tests.builders import make_plan_document, write_tables
from tests.odd_tables import make_config_tables

TYPE_CODE_BY_LENGTH = {12: 101, 10: 102, 14: 103}


def make_catalog_tables(
    spark, folder: Path, keys: Sequence[str], **extra_tables
) -> Tables:
    """Write test tables with a catalog in which each key's document type is derived from its length."""
    catalog = [
        (n, key, "1", TYPE_CODE_BY_LENGTH[len(key)], 200, "2022")
        for n, key in enumerate(keys)
    ]
    return Tables(
        spark,
        write_tables(
            folder,
            **make_config_tables(Random(0)),
            field_testing=catalog,
            **extra_tables,
        ),
    )


class FakeService:
    """Fake document service with configurable responses.

    ``status`` takes the rule name and the requested keys, and returns the HTTP status code.
    ``has_document`` takes a key and its timestamp, if there is one, and returns whether the document exists.
    """

    def __init__(
        self,
        tables: Tables,
        folder: Path,
        status=lambda *_: 200,
        has_document=lambda *_: True,
        **document_fields,
    ) -> None:
        self._log = log_dir = folder / f"requests-{uuid.uuid4().hex}"
        rule_names = {(rule.root, rule.selection): rule.name for rule in tables.rules()}
        template = make_plan_document("", **document_fields)
        log_dir.mkdir(parents=True)

        def transport(root, selection, keys, *timestamps):
            status_code = status(rule_names[root, selection], keys)
            (log_dir / uuid.uuid4().hex).write_text(
                json.dumps([rule_names[root, selection], keys, status_code])
            )
            documents = [
                template | {"tptIdKey": key}
                for key, *timestamp in zip(keys, *timestamps)
                if has_document(key, *timestamp)
            ]
            return status_code, json.dumps({"data": {root: documents}})

        self.transport = transport

    @property
    def requests(self) -> list[list]:
        return [json.loads(file.read_text()) for file in self._log.iterdir()]

    def pairs(self, status: int | None = None) -> set[tuple[str, str]]:
        return {
            (key, rule)
            for rule, keys, status_code in self.requests
            for key in keys
            if status in (None, status_code)
        }
