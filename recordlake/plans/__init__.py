"""ETL jobs for a housing resale data lake, built from the generic operators.

downloads -> raw -> validated -> cleaned -> transformed -> hashed
                        |           |            |
                      rule      duplicate    duplicate
                    violation    sale key    identifier      (three quarantine zones)
"""
