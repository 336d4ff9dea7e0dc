"""Tests for batch job outputs, input validation and checkpoint recovery. All invalid input is synthetic."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    NAN,
    add_file,
    assert_same_rows,
    basket_rows,
    frame,
    line,
    stopping,
    write_text,
)
from tillscope.errors import (
    MissingColumnsError,
    EmptyInputError,
    InvalidInputError,
    UnparseableValueError,
)
from tillscope.jobs import segmentation
from tillscope.jobs.customers import (
    read_rfm,
    store_monthly_rfm,
    store_rfm,
    store_rfm_of_exports,
)
from tillscope.jobs.descriptive import run_descriptive_report
from tillscope.jobs.market_basket import run_market_basket
from tillscope.jobs.preprocessing import Preprocessor, run_preprocessing
from tillscope.jobs.reduction import run_holdout, run_reduction
from tillscope.jobs.uploads import clean_uploads, load_strictly
from tillscope.operators.segments import STANDARD_MODEL, SegmentModel
from tillscope.plans.baskets import incidence_matrix
from tillscope.plans.preprocessing import label_encode_products, one_hot_gender
from tillscope.plans.segments import FIXED_START
from tillscope.sources.models import save_model
from tillscope.sources.progress import ResumableRun
from tillscope.sources.tables import read_table, table_path

SALES_HEADER = "InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"


def read_output(spark, output, name):
    return spark.read.parquet(f"{output}/{name}")


def upload(number, **overrides):
    defaults = {
        "invoice_no": "1",
        "quantity": "2",
        "invoice_date": "2025-01-01",
        "unit_price": "3",
        "customer_id": "07.5",
    }
    return {"upload_id": number, **defaults, **overrides}


def test_segmentation_writes_all_stages_and_resumes_after_last_completed_stage(
    spark, tmp_path, output
):
    sales = [f"{n},a,1,2025-01-0{n},{10**n},{n}" for n in (1, 2, 3)]
    source = write_text(tmp_path, "sales.csv", SALES_HEADER, *sales, "4,a,1,soon,1,4")
    with stopping(segmentation.KMeans, "fit"):
        segmentation.run_segmentation(spark, source, output)
    with patch.object(
        segmentation,
        "rfm_of_stored",
        side_effect=AssertionError("a finished stage ran again"),
    ):
        result = segmentation.run_segmentation(spark, source, output)

    assert_same_rows(
        read_output(spark, output, "clean_lines").select("total_price"),
        [[10.0], [100.0], [1000.0]],
    )
    assert_same_rows(
        read_output(spark, output, "rfm"),
        [(1, 3, 1, 10.0), (2, 2, 1, 100.0), (3, 1, 1, 1000.0)],
    )
    assert_same_rows(
        read_output(spark, output, "customers").select("cluster"), [[0], [1], [2]]
    )
    assert_same_rows(result.k_sweep.select("k"), [[2]])
    profiles_df = read_output(spark, output, "profiles").select(
        "customers", "mean_recency", "recency_z", "frequency_z"
    )
    assert_same_rows(
        profiles_df,
        [(1, 2.0 + offset, offset * 1.5**0.5, 0.0) for offset in (-1, 0, 1)],
    )


def test_segmentation_rejects_invalid_input(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        segmentation.run_segmentation(spark, str(tmp_path / "absent.csv"), output)
    with pytest.raises(MissingColumnsError, match="invoice_date, customer_id"):
        segmentation.run_segmentation(
            spark, write_text(tmp_path, "narrow.csv", "InvoiceNo", "1"), output
        )
    with pytest.raises(EmptyInputError):
        segmentation.run_segmentation(
            spark, frame(spark, "invoice_lines", [line(quantity=0)]), output
        )


@pytest.mark.parametrize(
    ("job", "model", "stop_at", "iterations_left", "table", "rows"),
    [
        (segmentation.run_fixed_start, FIXED_START, "iteration_9", 2, "iterations", 10),
        (
            segmentation.run_quarterly_refit,
            STANDARD_MODEL,
            "quarter_2025-07-01",
            3,
            "quarterly_centres",
            8,
        ),
    ],
)
def test_iterative_fits_resume_from_checkpoint(
    spark, tmp_path, job, model, stop_at, iterations_left, table, rows
):
    sale_dates = ["2025-01-05", "2025-03-01", "2025-08-01"]
    lines = [
        line(n, customer_id=n % 17, when=sale_dates[n % 3], unit_price=n**2 / 2)
        for n in range(40)
    ]
    source = table_path(add_file(tmp_path, "invoice_lines", lines), "invoice_lines")
    output = f"{tmp_path}/resumed"
    with stopping(ResumableRun, "step", lambda _, name, compute: name == stop_at):
        job(spark, source, output, model)
    with patch.object(
        segmentation, "move_centres", wraps=segmentation.move_centres
    ) as move_centres_spy:
        resumed = job(spark, source, output, model)
    assert (move_centres_spy.call_count, read_output(spark, output, table).count()) == (
        iterations_left,
        rows,
    )
    assert_same_rows(resumed, job(spark, source, f"{tmp_path}/undisturbed", model))


def test_scores_customers_with_saved_model(spark, output):
    model_path = save_model(
        spark, SegmentModel((1, 1, 10), [(1, 1, 0), (1, 1, 3)]), f"{output}/model.json"
    )
    segmentation.score_customers(
        frame(spark, "invoice_lines", [line(unit_price=20.0)]), model_path, output
    )
    assert_same_rows(
        read_output(spark, output, "customer_segments"), [(1, 1, 1, 20.0, 1, 1.0, 3.0)]
    )


def test_store_rfm_overwrites_table_unless_result_is_empty(spark, output):
    for customer_id in (1, 2):
        store_rfm(
            frame(spark, "invoice_lines", [line(customer_id=customer_id)]), output
        )
    with pytest.raises(EmptyInputError):
        store_rfm(frame(spark, "invoice_lines", [line(customer_id=None)]), output)
    assert_same_rows(read_rfm(spark, f"{output}/rfm"), [(2, 1, 1, 1.0)])


def test_read_rfm_rejects_missing_columns_and_empty_table(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="monetary"):
        read_rfm(
            spark,
            write_text(tmp_path, "narrow.csv", "CustomerID,Recency,Frequency", "1,1,1"),
        )
    with pytest.raises(EmptyInputError):
        read_rfm(
            spark,
            write_text(tmp_path, "empty.csv", "CustomerID,Recency,Frequency,Monetary"),
        )


def test_monthly_rfm_overwrites_only_requested_snapshot(spark, output):
    def make_lines_df(price):
        return frame(
            spark,
            "invoice_lines",
            [line(n, when=f"2025-0{n}-01", unit_price=price) for n in (1, 2)],
        )

    store_monthly_rfm(make_lines_df(1.0), output)
    snapshots_df = store_monthly_rfm(make_lines_df(5.0), output, [date(2025, 2, 1)])
    assert_same_rows(
        snapshots_df.select("month", "monetary"),
        [(date(2025, 1, 1), 1.0), (date(2025, 2, 1), 10.0)],
    )


def test_reports_skipped_export_files_and_quarantines_malformed_lines(spark, output):
    contents = [
        "InvoiceNo,InvoiceDate,CustomerID\n1,2025-01-01,7\n1,2",
        "InvoiceNo,Quantity\n1,2\n3,4",
    ]
    files_df = frame(
        spark,
        "invoice_files",
        [{"file_id": n, "content": text} for n, text in enumerate(contents)],
    )
    assert_same_rows(store_rfm_of_exports(files_df, output), [(7, 1, 1, 1.0, 1)])
    assert_same_rows(
        read_output(spark, output, "skipped_files"),
        [(1, "missing_columns", ["InvoiceDate", "CustomerID"])],
    )
    assert_same_rows(
        read_output(spark, output, "quarantine"), [(0, "malformed_line", 2, "1,2")]
    )
    assert read_output(spark, output, "clean_lines").count() == 1


def test_lenient_load_writes_csv_and_quarantines_unparseable_customer_ids(
    spark, output
):
    uploads = [
        upload(1),
        upload(2, customer_id="C7"),
        upload(3, customer_id="NA"),
        upload(4, quantity="dos"),
    ]
    clean_uploads(spark, frame(spark, "invoice_uploads", uploads), output)
    written_df = spark.read.csv(f"{output}/clean_lines", header=True)
    assert_same_rows(
        written_df.select("upload_id", "customer_id", "total_price"),
        [("1", "7", "6.0")],
    )
    assert_same_rows(
        read_output(spark, output, "quarantine").select(
            "upload_id", "unreadable.customer_id"
        ),
        [(2, "C7")],
    )


def test_rejected_strict_load_leaves_published_table_unchanged(spark, output):
    accepted = load_strictly(
        spark, frame(spark, "invoice_uploads", [upload(1, quantity="NA")]), output
    )
    rejected = load_strictly(
        spark,
        frame(spark, "invoice_uploads", [upload(2), upload(3, unit_price=" $3")]),
        output,
    )
    assert accepted.offences.isEmpty()
    assert rejected.published is None
    assert_same_rows(rejected.offences, [("unit_price", " $3", 1, 3)])
    assert_same_rows(
        read_output(spark, output, "typed_uploads").select("upload_id", "quantity"),
        [(1, None)],
    )


def test_market_basket_reports_counts_and_suggests_lower_thresholds_if_no_rules(
    spark, output
):
    lines_df = frame(spark, "invoice_lines", basket_rows(["ab", "ab", "a", "c"]))
    result = run_market_basket(spark, lines_df, output, top_n=1)
    assert result.report == {"baskets": 4, "products": 3, "rules": 2}
    assert_same_rows(
        result.top_rules, [(1, ["b"], ["a"], 0.5, 1.0, 4 / 3, "b → a", 1000.0)]
    )

    assert run_market_basket(spark, lines_df.limit(1), output).top_rules.isEmpty()
    assert "lower" in json.loads(Path(output, "report.json").read_text())["advice"]
    assert read_output(spark, output, "clean_lines").count() == 1


def test_market_basket_writes_nothing_on_unparseable_date(spark, tmp_path, output):
    source = write_text(
        tmp_path,
        "sales.csv",
        SALES_HEADER,
        "1,a,1,2025-01-01,1,1",
        "2,a,1,2025-02-30,1,1",
    )
    with pytest.raises(UnparseableValueError, match="2025-02-30"):
        run_market_basket(spark, source, output)
    assert not Path(output).exists()


def test_report_resolves_column_aliases_and_notes_fallbacks(spark, tmp_path, output):
    source = write_text(
        tmp_path, "sheet.csv", "AGE,Edad,Publicidad,SALES", "1,20.9,2,15", "1,31,NA,25"
    )
    report = run_descriptive_report(
        spark, source, output, save=True, fallback={"delivery_time": [1, 1, 1, 1, 9]}
    )
    stats = dict(report.statistics.collect())
    assert (stats["age_mean"], stats["pairs"], stats["delivery_outliers"]) == (
        25.5,
        1,
        1,
    )
    assert report.notes == ["the input lacks delivery_time: using the fallback values"]
    assert_same_rows(
        read_output(spark, output, "delivery_outliers"), [(9.0, "high", 1.0)]
    )
    assert_same_rows(read_output(spark, output, "ad_sales_pairs"), [(2.0, 15.0, 1)])
    assert_same_rows(
        read_output(spark, output, "age_frequencies").select("frequency"),
        [[1], [0], [1]],
    )


def test_report_pairs_fallback_values_with_input_values_by_position(spark, tmp_path):
    source = write_text(tmp_path, "sheet.csv", "ads", "3", "NA", "1", "2")
    report = run_descriptive_report(
        spark,
        source,
        mode="scatter",
        fallback={"advertising": [9], "takings": [30, 10, 20]},
    )
    assert_same_rows(
        report.tables["ad_sales_pairs"],
        [(3.0, 30.0, 1), (1.0, 10.0, 1), (2.0, 20.0, 1)],
    )
    assert report.notes == ["the input lacks takings: using the fallback values"]
    with pytest.raises(InvalidInputError, match="3 of advertising with 2 of takings"):
        run_descriptive_report(
            spark, source, mode="scatter", fallback={"takings": [1, 2]}
        )


@pytest.mark.parametrize("wild", [1e12, 1e19])
def test_report_includes_extreme_age_outlier_and_omits_empty_bins(spark, output, wild):
    metrics_df = frame(
        spark, "store_metrics", [{"edad": age} for age in (20.0, 21.0, wild)]
    )
    report = run_descriptive_report(spark, metrics_df, output, save=True)
    stats = dict(read_output(spark, output, "statistics").collect())
    assert (len(stats), stats["age_n"], stats["age_mean"]) == (
        14,
        3,
        pytest.approx(wild / 3),
    )
    assert_same_rows(
        read_output(spark, output, "age_frequencies").select("bin_start", "cumulative"),
        [(20.0, 2), (wild, 3)],
    )
    assert "only the occupied" in report.notes[0]


def test_report_respects_mode_and_does_not_save_by_default(spark, output):
    report = run_descriptive_report(spark, None, output, mode="scatter")
    assert (report.statistics.collect(), list(report.tables)) == (
        [("pairs", 0)],
        ["ad_sales_pairs"],
    )
    assert "no values" in report.notes[0]
    assert not Path(output).exists()


def test_preprocesses_file_without_ids(spark, tmp_path, output):
    records = ["Ana,20,Mujer,500", "Luis,NaN,Hombre,1500", "Eva,40,,"]
    result = run_preprocessing(
        spark,
        write_text(tmp_path, "forms.csv", "Nombre,Edad,Genero,Ingresos", *records),
        output,
    )
    people_df = result.people.select(
        "nombre", "edad", "ingresos", "genero_code", "segmento", "nuevo_segmento"
    )
    ana = ("Ana", 20.0, 500.0, 1, "Bajo", "Básico")
    luis = ("Luis", 30.0, 1500.0, 0, "Medio", "Avanzado")
    assert_same_rows(
        people_df, [ana, luis, ("Eva", 40.0, 1000.0, None, "Medio", "Básico")]
    )
    assert result.one_hot.columns == [
        "person_id",
        "nombre",
        "edad",
        "ingresos",
        "genero_Mujer",
    ]
    comparison_df = result.scaling_comparison.select(
        "position", "ingresos_norm", "ingresos_std"
    )
    assert_same_rows(comparison_df, [(0, 0.0, -1.22), (1, 1.0, 1.22), (2, 0.5, 0.0)])


def test_saved_preprocessor_does_not_refit_on_new_data(spark, output):
    train_rows = [
        {"edad": 30.0, "ingresos": income, "genero": "Mujer"}
        for income in (100.0, 300.0)
    ]
    Preprocessor.fit(frame(spark, "people", train_rows)).save(output)
    new_df = frame(
        spark,
        "people",
        [{"edad": 32.0, "ingresos": 500.0, "genero": "Otro"}, {"edad": NAN}],
    )
    transformed_df = Preprocessor.load(spark, output).transform(new_df)
    expected = [(2.0, 2.0, 3.0, -1), (0.0, 0.5, 0.0, None)]
    assert_same_rows(
        transformed_df.select(
            "edad_std", "ingresos_norm", "ingresos_std", "genero_code"
        ),
        expected,
    )


def test_one_hot_disambiguates_column_names_differing_only_by_case(
    spark, tmp_path, output
):
    genders = ["Hombre", "MUJER", "Mujer", None]
    records = [{"genero": gender, "nombre": gender} for gender in genders]
    one_hot_gender(spark, add_file(tmp_path, "people", records), output)
    wide_df = read_output(spark, output, "people_one_hot")
    assert "genero" not in wide_df.columns
    assert wide_df.columns[-2:] == ["genero_MUJER", "genero_Mujer__2"]
    assert_same_rows(
        wide_df.select("nombre", *wide_df.columns[-2:]),
        [(g, g == "MUJER", g == "Mujer") for g in genders],
    )


def test_one_hot_supports_high_cardinality_column(spark, tmp_path, output):
    records = [{"person_id": n, "genero": f"g{n:05d}"} for n in range(10_002)]
    encoded_df = one_hot_gender(spark, add_file(tmp_path, "people", records), output)
    last_row = encoded_df.where("person_id = 10001").first()
    assert (last_row.dummies, last_row.hot_column) == (
        [False] * 10_000 + [True],
        "genero_g10001",
    )
    assert read_output(spark, output, "people_one_hot").columns[-1] == "genero_g10001"


def test_writes_product_codes_and_incidence_matrix_with_column_mapping(
    spark, tmp_path, output
):
    data_dir = add_file(
        tmp_path, "invoice_lines", basket_rows([["b", "a"], ["b", None]])
    )
    label_encode_products(spark, data_dir, output)
    incidence_matrix(spark, data_dir, output)
    encoded_df = read_output(spark, output, "coded_lines").select("description", "code")
    assert_same_rows(encoded_df, [("a", 0), ("b", 1), ("b", 1), (None, None)])
    assert_same_rows(
        read_output(spark, output, "legend"), [("product_1", "b"), ("product_2", "a")]
    )
    assert_same_rows(
        read_output(spark, output, "incidence"),
        [(0, True, True, 0), (1, True, False, 0)],
    )


def test_reduction_quarantines_invalid_rows_and_reports_selected_features(
    spark, tmp_path, output
):
    rows = ["0,5,0,no", "9,5,9,yes", "0,5,1,no", "-1,5,1,no", "1,,1,no", "1,5,1,"]
    source = write_text(tmp_path, "answers.csv", "a,b,c,ill", *rows)
    result = run_reduction(spark, source, output, label="ill", features=["a", "b", "c"])
    assert result.report["kept_features"] == ["a", "c"]
    assert sum(result.report["variance_ratios"]) == pytest.approx(1)
    assert [row["response_id"] for row in result.report["preview"]] == [0, 1]
    quarantine_df = result.quarantine.select(
        "response_id", "null_columns", "negative_columns"
    )
    assert_same_rows(quarantine_df, [(3, "", "a"), (4, "b", ""), (5, "ill", "")])
    with pytest.raises(MissingColumnsError, match="diagnostico"):
        run_reduction(spark, source, output, features=["a", "b", "c"])


def test_two_components_predict_holdout_diagnoses_better_than_chance(
    spark, data_dir, output
):
    predictions = (
        run_holdout(read_table(spark, data_dir, "health_survey"), "2025-01-01", output)
        .toArrow()
        .to_pandas()
    )
    is_correct = predictions.diagnostico == predictions.predicted
    assert json.loads(Path(output, "report.json").read_text()) == {
        "rows": len(is_correct),
        "accuracy": is_correct.mean(),
    }
    assert is_correct.groupby(predictions.diagnostico).mean().mean() > 0.55
    assert read_output(spark, output, "confusion").count() == 4
