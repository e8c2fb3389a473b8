SELECT address, is_erc20, is_erc721 FROM eth_contracts WHERE is_erc20 OR is_erc721
