"""The column plan: which fields the models use and how each is encoded."""

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthcast.domain import column_of
from hearthcast.operators.sizing import collect_settings


def is_model_field() -> Column:
    """Return a predicate for the column plan rows whose field is used by the models."""
    return col("keep_for_model").isin("Yes", "Split")


def parse_ordinal_map(text: str | None) -> dict[str, int]:
    """Parse ``value|integer|value|integer``, skipping malformed pairs and keeping the last pair for each value."""
    tokens = (text or "").split("|")
    pairs = zip(tokens[0::2], tokens[1::2])
    return {
        value: int(ordinal)
        for value, ordinal in pairs
        if re.fullmatch(r"[+-]?[0-9]{1,18}", ordinal)
        and -(2**31) <= int(ordinal) < 2**31
    }


@dataclass(frozen=True)
class PlannedField:
    name: str
    encoder: str | None
    ordinals: dict[str, int]

    @property
    def column(self) -> str:
        return column_of(self.name)


@dataclass(frozen=True)
class ColumnPlan:
    """The fields used by the models, sorted by name."""

    fields: tuple[PlannedField, ...]

    @classmethod
    def read(cls, column_plan: DataFrame) -> "ColumnPlan":
        model_fields = column_plan.filter(is_model_field()).select(
            "field_name", "encoder", "label_encoder_dict"
        )
        rows = sorted(
            collect_settings(model_fields, "the column plan"),
            key=lambda row: row.field_name,
        )
        return cls(
            tuple(
                PlannedField(name, encoder, parse_ordinal_map(text))
                for name, encoder, text in rows
            )
        )

    def to_json(self) -> str:
        return json.dumps([asdict(field) for field in self.fields])

    @classmethod
    def from_json(cls, text: str) -> "ColumnPlan":
        return cls(tuple(PlannedField(**field) for field in json.loads(text)))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def encoded_by(self, encoder: str) -> list[PlannedField]:
        return [field for field in self.fields if field.encoder == encoder]
