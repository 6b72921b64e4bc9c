"""Fields that end in a carriage return are no values."""

from layerhouse.schemas import FEEDS_BY_TABLE
from layerhouse.sources.feeds import accepted_rows, parse_feed


def test_carriage_returns_inside_fields_are_rejected(spark):
    cases = {
        "crm_prd_info": ["1\r,K,N,5,R,2020-01-01 00:00:00,", "1,K,N,5,R,2020-01-01 00:00:00\r,", "1,K,N,5,R,,2020-01-01 00:00:00\r\r"],
        "erp_cust_az12": ["C,2020-01-01\r,F"],
        "crm_sales_details": ["O,P,1,1,1,1,1,1,10\r\r"],
    }
    for table, lines in cases.items():
        feed = FEEDS_BY_TABLE[table]
        good = [line.replace("\r", "") for line in lines]
        rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines + good)], "file_name string, line_no long, line string")
        assert accepted_rows(parse_feed(rows, feed), feed).count() == len(good), table
