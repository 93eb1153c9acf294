"""Input table definitions: schemas, source files and field requirements."""

from dataclasses import dataclass
from enum import Enum

STRING = "string"
INTEGER = "bigint"
NUMBER = "double"
TIMESTAMP = "timestamp_ntz"
COUNT_MAP = "map<string,bigint>"
JSON_TEXT = "json"  # Stored as a string containing one JSON value of any type.


class FieldRequirement(Enum):
    """Whether a field must be non-null, must be present but is nullable, or is optional."""

    VALUE = "must hold a usable value"
    PRESENCE = "is read, but may be null"
    NONE = "is descriptive and may be absent"


@dataclass(frozen=True)
class Field:
    """A field in an input table's schema."""

    name: str
    kind: str
    need: FieldRequirement = FieldRequirement.VALUE

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of the field's column."""
        return STRING if self.kind == JSON_TEXT else self.kind


@dataclass(frozen=True)
class Table:
    """An input table definition.

    A ``numbered`` table also has ``line_no``, a unique sequence number that increases in source
    order. ``key`` names the ID column of the user or business that a record belongs to.
    """

    name: str
    fields: tuple[Field, ...]
    file_name: str | None = None
    key: str | None = None
    numbered: bool = True

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        columns = [f"{field.name} {field.sql_type}" for field in self.fields]
        return ", ".join(["line_no bigint", *columns] if self.numbered else columns)

    @property
    def required_fields(self) -> tuple[Field, ...]:
        """The fields that must be non-null for a row to be complete."""
        return tuple(
            field for field in self.fields if field.need is FieldRequirement.VALUE
        )

    @property
    def used_fields(self) -> tuple[Field, ...]:
        """The fields used to build model features."""
        return tuple(
            field for field in self.fields if field.need is not FieldRequirement.NONE
        )


USERS = Table(
    "site_users",
    (
        Field("user_id", STRING),
        Field("average_stars", NUMBER),
        Field("review_count", INTEGER),
        Field("fans", INTEGER),
        Field("funny", INTEGER),
        Field("cool", INTEGER),
        Field("useful", INTEGER),
        Field("elite", JSON_TEXT, FieldRequirement.PRESENCE),
        Field("member_since", STRING, FieldRequirement.PRESENCE),
        Field("compliment_funny", INTEGER),
        Field("compliment_cool", INTEGER),
        Field("compliment_photos", INTEGER),
        Field("compliment_writer", INTEGER),
        Field("compliment_hot", INTEGER),
        Field("compliment_note", INTEGER),
        Field("friends", JSON_TEXT, FieldRequirement.PRESENCE),
    ),
    file_name="user.json",
    key="user_id",
)

BUSINESSES = Table(
    "businesses",
    (
        Field("business_id", STRING),
        Field("review_count", INTEGER),
        Field("stars", NUMBER),
        Field("is_open", INTEGER),
        Field("attributes", JSON_TEXT, FieldRequirement.PRESENCE),
        Field("business_name", STRING, FieldRequirement.NONE),
        Field("city", STRING, FieldRequirement.NONE),
        Field("latitude", NUMBER, FieldRequirement.NONE),
        Field("longitude", NUMBER, FieldRequirement.NONE),
        Field("categories", STRING, FieldRequirement.NONE),
    ),
    file_name="business.json",
    key="business_id",
)

CHECKINS = Table(
    "checkins",
    (Field("business_id", STRING), Field("time_slots", COUNT_MAP)),
    file_name="checkin.json",
    key="business_id",
)

PHOTOS = Table(
    "photos",
    (
        Field("business_id", STRING),
        Field("photo_id", STRING, FieldRequirement.PRESENCE),
        Field("caption", STRING, FieldRequirement.NONE),
    ),
    file_name="photo.json",
    key="business_id",
    numbered=False,
)

TIPS = Table(
    "tips",
    (
        Field("business_id", STRING),
        Field("user_id", STRING, FieldRequirement.PRESENCE),
        Field("likes", INTEGER),
        Field("text", STRING),
        Field("posted_at", TIMESTAMP, FieldRequirement.NONE),
    ),
    file_name="tip.json",
    key="business_id",
    numbered=False,
)

# The five source tables used to build model features.
RECORD_TABLES = (USERS, BUSINESSES, CHECKINS, PHOTOS, TIPS)

REVIEWS = Table(
    "reviews",
    (
        Field("review_id", STRING),
        Field("user_id", STRING),
        Field("business_id", STRING),
        Field("stars", NUMBER, FieldRequirement.NONE),
        Field("text", STRING, FieldRequirement.NONE),
        Field("useful", INTEGER, FieldRequirement.NONE),
        Field("funny", INTEGER, FieldRequirement.NONE),
        Field("cool", INTEGER, FieldRequirement.NONE),
        Field("posted_at", TIMESTAMP, FieldRequirement.NONE),
    ),
    file_name="review*.json",
    numbered=False,
)

_PAIR_FIELDS = (
    Field("user_id", STRING, FieldRequirement.PRESENCE),
    Field("business_id", STRING, FieldRequirement.PRESENCE),
    Field("stars", STRING, FieldRequirement.NONE),
)
TRAIN_PAIRS = Table("train_pairs", _PAIR_FIELDS, file_name="*train.csv")
TEST_PAIRS = Table("test_pairs", _PAIR_FIELDS, file_name="*test.csv")

# Raw lines from incremental deliveries of the five record files and of additional pair files.
_LINE_FIELDS = (Field("file_name", STRING), Field("raw_line", STRING))
JSON_LINES = Table("json_lines", _LINE_FIELDS)
CSV_LINES = Table("csv_lines", _LINE_FIELDS)
