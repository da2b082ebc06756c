import datetime as dt
import os
from decimal import Decimal

from tarmac.sources.tables import read_table, schema, write_table


def test_typed_reads_fill_defaults_for_absent_columns(spark, tmp_dir):
    csv_dir = os.path.join(tmp_dir, "flights_csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w") as f:
        f.write("flight_id,flight_number,airline_id,origin_airport_id,destination_airport_id,"
                "departure_time,arrival_time,duration_minutes,economy_price\n"
                "7,AB1,1,2,3,2026-07-01T10:00:00Z,2026-07-01T12:00:00Z,120,99.50\n")
    row = read_table(spark, csv_dir, "flights", fmt="csv").first()
    assert row.flight_id == 7 and row.economy_price == Decimal("99.50")
    assert row.status == "scheduled" and row.available_seats == 0 and row.first_price is None
    assert row.departure_time == dt.datetime(2026, 7, 1, 10, 0)
    json_dir = os.path.join(tmp_dir, "tickets_json")
    os.makedirs(json_dir)
    with open(os.path.join(json_dir, "part.json"), "w") as f:
        f.write('{"ticket_id": 1, "ticket_number": "AB-2026-0001", "booking_id": 2, '
                '"passenger_id": 3, "flight_id": 7, "price": 10.5}\n')
    t = read_table(spark, json_dir, "tickets", fmt="json").first()
    assert (t.class_type, t.baggage_kg, t.status, t.price) == ("economy", 20, "issued", Decimal("10.50"))
    out = os.path.join(tmp_dir, "version")
    write_table(read_table(spark, json_dir, "tickets", fmt="json"), out)
    back = spark.read.parquet(out)
    assert back.columns == schema("tickets").names
    assert back.count() == 1
