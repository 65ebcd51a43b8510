"""DuckDB expression templates that restate the key and cast rules in SQL.

They exist to build the reference SQL the query tests compare against, written
independently of the Spark expressions (RE2 syntax, DuckDB functions).
"""

WS = r"[ \t\n\r\f]"
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
ISO = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)"
       r"[ ]*(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def name_key(x: str) -> str:
    return f"lower(trim({x}))"


def date_of(x: str) -> str:
    return (f"(case when regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') "
            f"then try_cast(substr({x}, 1, 10) as date) end)")


def int_of(x: str, pad: str = WS + "*") -> str:
    inner = f"regexp_extract({x}, '^{pad}({DECIMAL}){pad}$', 1)"
    return (f"(case when regexp_full_match({x}, '{pad}{DECIMAL}{pad}') "
            f"then try_cast(round(cast({inner} as double)) as integer) end)")


def json_int(x: str) -> str:
    return (f"(case when regexp_full_match({x}, '{DECIMAL}') "
            f"then try_cast(round(cast({x} as double)) as integer) end)")


def double_of(x: str) -> str:
    inner = f"regexp_extract({x}, '^{WS}*({DECIMAL}){WS}*$', 1)"
    return f"(case when regexp_full_match({x}, '{WS}*{DECIMAL}{WS}*') then cast({inner} as double) end)"


def utc_of(x: str) -> str:
    local = f"try_cast(regexp_extract({x}, '{ISO}', 1) as timestamp)"
    zone = f"regexp_extract({x}, '{ISO}', 5)"
    minutes = (f"(case when {zone} in ('', 'Z') then 0 else "
               f"(case when substr({zone}, 1, 1) = '-' then -1 else 1 end) * "
               f"(cast(substr(regexp_replace({zone}, '[^0-9]', '', 'g'), 1, 2) as integer) * 60 + "
               f"coalesce(try_cast(nullif(substr(regexp_replace({zone}, '[^0-9]', '', 'g'), 3, 2), '') as integer), 0)) end)")
    return f"({local} - to_minutes(cast({minutes} as bigint)))"


def label_code(x: str) -> str:
    return f"trim(split_part({x}, '-', 1))"


def attribute(fields: str, label: str) -> str:
    return (f"coalesce(list_filter({fields}, lambda e: e.fieldLabel = '{label}')[1].valueLabel, '')")
