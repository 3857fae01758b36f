import os
import tempfile

from starmart.sources.seed import read_seed


def test_seed_csv_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "country_currency.csv")
    # Made-up lookup rows for the test, written with a UTF-8 byte-order mark.
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("Country,Currency,Currency_Code\nValdoria,Valdor,VLD\n\"quenmark \",Krone,QMK\n")
    df = read_seed(spark, path)
    assert df.columns == ["Country", "Currency", "Currency_Code"]
    assert sorted(map(tuple, df.collect())) == [("Valdoria", "Valdor", "VLD"), ("quenmark ", "Krone", "QMK")]
    inferred = read_seed(spark, path, schema=None)
    assert inferred.columns == ["Country", "Currency", "Currency_Code"]
