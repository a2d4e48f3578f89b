SELECT *, orderqty * unitprice::DECIMAL(38, 4) * (1 - unitpricediscount) AS amount FROM current_lines
