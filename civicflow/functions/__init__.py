"""Column -> Column building blocks."""

from civicflow.functions.arrays import attribute, point_lng_lat
from civicflow.functions.casts import (date_prefix, decimal_to_int, is_decimal_text, lenient_cast, lenient_double,
                                       lenient_int, naive_timestamp, to_utc_naive)
from civicflow.functions.json import amount_or_sum, first_int, first_present, nested_text, object_problem, parse_object
from civicflow.functions.stamps import as_of_literal, change_since, stamp
from civicflow.functions.text import (address_key, is_blank, label_code, name_key, recover_field,
                                      school_name_key, strip_spaces)

__all__ = [
    "attribute", "point_lng_lat", "date_prefix", "lenient_cast", "decimal_to_int", "is_decimal_text", "lenient_double",
    "lenient_int", "naive_timestamp", "to_utc_naive", "amount_or_sum", "first_int", "first_present",
    "nested_text", "object_problem", "parse_object", "as_of_literal", "change_since", "stamp",
    "address_key", "is_blank", "label_code", "name_key", "recover_field", "school_name_key", "strip_spaces",
]
