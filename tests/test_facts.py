"""Case master, wide table and fact aggregates."""


def _serial_group(crime_no):
    return crime_no[0], crime_no[5:9], crime_no[9:13]


def test_crime_no_fixture():
    # category "1", district 5, station 37, year 2023, third case of its group
    parts = ["1", "5".zfill(4), "37".zfill(4), "2023", "3".zfill(5)]
    assert "".join(parts) == "100050037202300003"


FIR_COLUMNS = """fir_id long, district_name string, unit_name string, unit_id long, fir_year int, fir_month int,
    fir_day int, fir_type string, fir_stage string, crime_group_name string, crime_head_name string, latitude double,
    longitude double, act_section string, io_name string, kgid string, male int, female int, boy int, girl int,
    accused_count int, arrested_count int, chargesheeted_count int"""
