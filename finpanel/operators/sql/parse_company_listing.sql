-- needs: listing
SELECT response_id, item_pos, symbol, name, exchange, category, price, crawled_date FROM listing
