('', 'not available', 'nan', 'none', 'null', '<na>')
