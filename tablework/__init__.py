"""tablework: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Four jobs live here, each as plain functions from DataFrames to lazy DataFrames:

* flights    - raw flight CSV lines -> validated rows, quarantine, delay and route reports
* reviews    - critic reviews -> date validation, keep-best de-duplication, rating summary,
               catalog join
* indicators - wide indicator CSV downloads -> long yearly panel, trailing statistics,
               growth rankings, benchmark comparison
* prices     - fetched web pages + robots.txt bodies -> robots verdicts, tiered price
               extraction, rejects

Operators never create a session and never collect data rows to the driver.
"""

__version__ = "0.1.0"
