"""Reference SQL statements by query name, for the queries that define one."""

import inspect

from kerbside.queries.catalogue import QUERIES

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
