"""Feature preprocessing for registration forms: imputation, encoding, binning and scaling."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.bands import INCOME_BANDS, NEW_INCOME_BANDS
from tillscope.operators.encoding import (
    apply_label_encoding,
    fit_label_encoding,
    one_hot,
)
from tillscope.operators.ranking import with_row_index
from tillscope.operators.scaling import (
    ScalerStats,
    fill_with_means,
    fit_scales,
    normalize,
    standardize,
)
from tillscope.session import run_concurrently
from tillscope.sources.inputs import Source, conform_to_schema, open_source, with_row_id
from tillscope.sources.storage import read_json, write_json, write_table

NUMERIC = ("edad", "ingresos")
SCALED = ("edad_norm", "ingresos_norm", "edad_std", "ingresos_std")
_SCHEMA = "person_id bigint, nombre string, edad double, genero string, ingresos double"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaler statistics for age and income (``scales``) and label encoding for gender (``codes``)."""

    scales: dict[str, ScalerStats]
    codes: DataFrame

    @classmethod
    def fit(cls, people: DataFrame) -> "Preprocessor":
        """Fit the scalers and the label encoding on ``people``."""
        return cls(
            *run_concurrently(
                people.sparkSession,
                lambda: fit_scales(people, NUMERIC),
                lambda: fit_label_encoding(people, "genero"),
            )
        )

    def save(self, folder: str) -> None:
        """Write ``scales.json`` and the ``genero_codes`` table."""
        write_table(self.codes, folder, "genero_codes")
        scales = {name: asdict(stats) for name, stats in self.scales.items()}
        write_json(self.codes.sparkSession, f"{folder}/scales.json", scales)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        scales = {
            name: ScalerStats(**fields)
            for name, fields in read_json(spark, f"{folder}/scales.json").items()
        }
        return cls(scales, spark.read.parquet(f"{folder}/genero_codes"))

    def transform(self, people: DataFrame) -> DataFrame:
        """Mean-impute age and income, then add the ``SCALED`` columns and ``genero_code``, without refitting."""
        scaled = standardize(
            normalize(fill_with_means(people, self.scales), self.scales),
            self.scales,
            "_std",
        )
        encoded = apply_label_encoding(scaled, self.codes, "genero", "genero_code")
        return encoded.withColumn("genero_code", F.col("genero_code").cast("int"))


@dataclass(frozen=True)
class PreprocessingResult:
    """Outputs written by ``run_preprocessing``."""

    people: DataFrame
    one_hot: DataFrame
    scaling_comparison: DataFrame


def with_income_bands(people: DataFrame) -> DataFrame:
    """Add the income band number and label under both the old and the new binning scheme."""
    income = F.col("ingresos")
    return people.withColumns(
        {
            "band": INCOME_BANDS.number(income),
            "new_band": NEW_INCOME_BANDS.number(income),
            "segmento": INCOME_BANDS.label(income),
            "nuevo_segmento": NEW_INCOME_BANDS.label(income),
        }
    )


def compare_scalings(scaled: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Round ``columns`` to two decimals (half-even) and add a ``position`` row index ordered by ``person_id``."""
    rounded = scaled.select(
        "person_id", *(F.bround(name, 2).alias(name) for name in columns)
    )
    return with_row_index(rounded, ["person_id"], "position").select(
        "person_id", "position", *columns
    )


def run_preprocessing(
    spark: SparkSession, source: Source, output: str
) -> PreprocessingResult:
    """Write ``people``, ``people_one_hot`` and ``scaling_comparison`` under ``output``."""
    typed = conform_to_schema(
        open_source(spark, source, _SCHEMA), _SCHEMA, required=[*NUMERIC, "genero"]
    )
    forms = with_row_id(typed, "person_id")
    preprocessor = Preprocessor.fit(forms)
    derived_columns = ("genero_code", "segmento", "nuevo_segmento", *SCALED)
    people = write_table(
        with_income_bands(preprocessor.transform(forms)).select(
            *forms.columns, *derived_columns
        ),
        output,
        "people",
    )
    comparison = write_table(
        compare_scalings(people, NUMERIC + SCALED), output, "scaling_comparison"
    )
    one_hot_df = one_hot(
        people.select(*forms.columns, "genero_code"),
        preprocessor.codes,
        "genero",
        "genero_code",
    )
    return PreprocessingResult(
        people, write_table(one_hot_df, output, "people_one_hot"), comparison
    )
