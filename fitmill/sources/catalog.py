"""Catalog of input datasets, with their columns in file order and their source file formats."""

from fitmill.sources.dataset import Dataset
from fitmill.sources.layouts import Delimited, LineFormat


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


def _csv_formats(**options) -> dict[str, Delimited]:
    return {
        "csv": Delimited(**options),
        "multiline.csv": Delimited(multiline=True, **options),
    }


def _tsv_format(**header_names: str) -> Delimited:
    return Delimited("\t", header_names=header_names, quoted=False, substitute=" ")


_LINE_COLUMNS = {"line_no": "bigint", "line": "string"}
WINE_LINES = Dataset(
    "wine_lines",
    _LINE_COLUMNS,
    {"numbered.csv": LineFormat(","), "csv": LineFormat()},
    "line_no",
)
_LIBSVM = {"numbered.libsvm": LineFormat(" "), "libsvm": LineFormat()}
WINE_SPARSE_LINES = Dataset("wine_sparse_lines", _LINE_COLUMNS, _LIBSVM, "line_no")
SPARSE_SAMPLES = Dataset("samples", _LINE_COLUMNS, _LIBSVM, "line_no")

_CENSUS_FIELDS = _string_columns(
    "age work_class fnlwgt education education_num marital_status occupation relationship race gender "
    "capital_gain capital_loss hours_per_week native_country label"
)
CENSUS = Dataset(
    "census",
    {"line_no": "bigint", **_CENSUS_FIELDS},
    {
        "numbered.csv": Delimited(header=False),
        # Without a header, a quoted line break in the first record would be auto-detected as the line separator.
        "numbered.multiline.csv": Delimited(
            header=False, multiline=True, line_end="\n"
        ),
        "csv": Delimited(header=False),
    },
    "line_no",
)

_AUTO_FIELDS = _string_columns(
    "symboling normalized_losses make fuel_type aspiration num_of_doors body_style drive_wheels engine_location "
    "wheel_base length width height curb_weight engine_type num_of_cylinders engine_size fuel_system bore stroke "
    "compression_ratio horsepower peak_rpm city_mpg highway_mpg price"
)
_AUTO_HEADER = {name: name.replace("_", "-") for name in ["line_no", *_AUTO_FIELDS]}
AUTOS = Dataset(
    "autos",
    {"line_no": "bigint", **_AUTO_FIELDS},
    {
        "numbered.csv": Delimited(header_names=_AUTO_HEADER),
        "numbered.multiline.csv": Delimited(header_names=_AUTO_HEADER, multiline=True),
        "csv": Delimited(header_names=_AUTO_HEADER),
    },
    "line_no",
)

PASSENGERS = Dataset(
    "passengers",
    {
        "passenger_id": "bigint",
        **_string_columns("survived pclass full_name sex age fare cabin embarked"),
    },
    _csv_formats(optional=["full_name", "cabin"]),
)

_RIDE_FIELDS = _string_columns(
    "ride_date season yr mnth holiday weekday workingday weathersit temp atemp hum windspeed cnt"
)
RIDE_DAYS = Dataset(
    "ride_days",
    {"record_no": "bigint", "station_id": "bigint", **_RIDE_FIELDS},
    {
        "numbered.csv": Delimited(),
        "csv": Delimited(optional=["station_id", "ride_date"]),
    },
    "record_no",
)

RATINGS = Dataset(
    "ratings",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "string",
        "rated_at": "bigint",
    },
    {
        "csv": Delimited(
            header_names={
                "user_id": "userId",
                "movie_id": "movieId",
                "rated_at": "timestamp",
            }
        ),
        "dat": Delimited("::", header=False, quoted=False),
    },
)

MOVIES = Dataset(
    "movies",
    {"movie_id": "bigint", "title": "string", "genres": "string"},
    _csv_formats(header_names={"movie_id": "movieId"}),
)

PLAYS = Dataset(
    "plays",
    {"user_id": "bigint", "artist_id": "bigint", "weight": "string"},
    {"tsv": _tsv_format(user_id="userID", artist_id="artistID")},
)

ARTISTS = Dataset(
    "artists",
    {"artist_id": "bigint", "name": "string", "url": "string"},
    {"tsv": _tsv_format(artist_id="id")},
)

REC_REQUESTS = Dataset(
    "rec_requests",
    {
        "request_id": "bigint",
        "service": "string",
        "user_id": "bigint",
        "num_recs": "int",
        "requested_at": "timestamp",
    },
    {"csv": Delimited()},
)
