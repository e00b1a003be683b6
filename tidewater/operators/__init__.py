"""DataFrame-to-DataFrame operators, one module per kind of data: purchase feeds
(``purchases``), delimited text (``tokens``), keyed stores (``keyed``), wide-column cells
(``cells``), message logs (``log``), typed records (``records``), and chunked ordered
scans shared by the log operators (``ordered``)."""
