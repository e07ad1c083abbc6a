"""Pure DataFrame-to-DataFrame jobs, one module per business area.

Every operator takes a :class:`proofbox.sources.tables.Tables` bundle (and its parameters) and
returns a lazy DataFrame; nothing is collected to the driver.
"""
